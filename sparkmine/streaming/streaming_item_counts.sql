-- Baskets holding each item and the earliest of their times, every basket id once.
WITH one AS (
    SELECT DISTINCT ON (basket_id) basket_id, line, placed_at FROM baskets
), held AS (
    SELECT DISTINCT basket_id, placed_at, t AS item
    FROM one, unnest(string_split_regex(line, '[ \t\n\r\f\v]+')) AS u(t)
    WHERE t <> ''
)
SELECT item, count(*)::BIGINT AS baskets, min(placed_at) AS first_placed_at FROM held GROUP BY item
