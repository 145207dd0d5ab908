-- Distinct points whose vector holds 8 non-null finite values.
SELECT point_id, features FROM (SELECT DISTINCT ON (point_id) point_id, features FROM points)
WHERE features IS NOT NULL AND len(features) = 8
  AND len(list_filter(features, lambda x: x IS NULL OR isnan(x) OR isinf(x))) = 0
