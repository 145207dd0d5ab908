-- Distinct valid rating events.
SELECT DISTINCT user_id, item_id, rating, rated_at FROM ratings
WHERE item_id IS NOT NULL AND rating IS NOT NULL AND rating BETWEEN 1 AND 5
