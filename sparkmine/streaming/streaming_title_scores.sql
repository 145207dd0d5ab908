-- Mean current rating and number of raters per title; a user's newest valid rating counts.
WITH current AS (
    SELECT user_id, item_id, max((rated_at, rating)) AS m
    FROM ratings
    WHERE item_id IS NOT NULL AND rating BETWEEN 1 AND 5
    GROUP BY 1, 2
)
SELECT item_id, count(*) AS n_users, avg(m[2])::DOUBLE AS mean_rating, max(m[1]) AS last_rated_at
FROM current
GROUP BY 1
