-- Distinct examples with 10 finite features, a label of +1 or -1 and a known split.
SELECT example_id, features, label, split
FROM (SELECT DISTINCT ON (example_id) example_id, features, label, split FROM examples)
WHERE features IS NOT NULL AND len(features) = 10
  AND len(list_filter(features, lambda x: x IS NULL OR isnan(x) OR isinf(x))) = 0
  AND label IN (1.0, -1.0) AND split IN ('train', 'test')
