-- Current rating per user and title: latest time, larger rating on ties; distinct valid events.
WITH v AS (
    SELECT DISTINCT user_id, item_id, rating, rated_at FROM ratings
    WHERE item_id IS NOT NULL AND rating IS NOT NULL AND rating BETWEEN 1 AND 5
)
SELECT user_id, item_id,
       arg_max(rating, (rated_at, rating)) AS rating, max(rated_at) AS rated_at,
       count(*)::BIGINT AS n_events
FROM v GROUP BY user_id, item_id
