-- The 'random' seed set.
SELECT cluster, center FROM start_centroids WHERE centroid_set = 'random'
