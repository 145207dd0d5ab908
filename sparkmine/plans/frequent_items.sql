-- Items held by more than 100 distinct baskets.
WITH one AS (
    SELECT DISTINCT ON (basket_id) basket_id, line FROM baskets
), held AS (
    SELECT DISTINCT basket_id, t AS item
    FROM one, unnest(string_split_regex(line, '[ \t\n\r\f\v]+')) AS u(t)
    WHERE t <> ''
)
SELECT item, count(*)::BIGINT AS support
FROM held GROUP BY item HAVING count(*) > 100
