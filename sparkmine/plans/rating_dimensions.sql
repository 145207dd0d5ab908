-- Largest and distinct user and title ids, and distinct pairs, among valid ratings.
SELECT max(user_id) AS max_user_id, max(item_id) AS max_item_id,
       count(DISTINCT user_id)::BIGINT AS n_users, count(DISTINCT item_id)::BIGINT AS n_items,
       count(DISTINCT (user_id, item_id))::BIGINT AS n_pairs
FROM ratings
WHERE item_id IS NOT NULL AND rating IS NOT NULL AND rating BETWEEN 1 AND 5
