-- Valid distinct rating events per title and UTC day, with their mean rating.
WITH v AS (
    SELECT DISTINCT user_id, item_id, rating, rated_at FROM ratings
    WHERE item_id IS NOT NULL AND rating IS NOT NULL AND rating BETWEEN 1 AND 5
)
SELECT item_id, CAST(timezone('UTC', rated_at) AS DATE) AS day,
       count(*)::BIGINT AS n_ratings, avg(rating::DOUBLE) AS avg_rating
FROM v GROUP BY 1, 2
