-- Nearest 'random' seed centroid of every valid point, by squared Euclidean distance.
WITH p AS (
    SELECT DISTINCT ON (point_id) point_id, features FROM points
), v AS (
    SELECT point_id, features FROM p
    WHERE features IS NOT NULL AND len(features) = 8
      AND len(list_filter(features, lambda x: x IS NULL OR isnan(x) OR isinf(x))) = 0
), c AS (
    SELECT cluster, center FROM start_centroids WHERE centroid_set = 'random'
), d AS (
    SELECT v.point_id, c.cluster,
           list_sum(list_transform(range(1, 9), lambda i: (v.features[i] - c.center[i]) * (v.features[i] - c.center[i]))) AS sq_dist
    FROM v, c
)
SELECT point_id, arg_min(cluster, (sq_dist, cluster)) AS cluster, min(sq_dist) AS sq_dist
FROM d GROUP BY point_id
