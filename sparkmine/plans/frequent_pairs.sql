-- Unordered item pairs held by more than 100 distinct baskets.
WITH one AS (
    SELECT DISTINCT ON (basket_id) basket_id, line FROM baskets
), held AS (
    SELECT DISTINCT basket_id, t AS item
    FROM one, unnest(string_split_regex(line, '[ \t\n\r\f\v]+')) AS u(t)
    WHERE t <> ''
)
SELECT x.item AS item_a, y.item AS item_b, count(*)::BIGINT AS support
FROM held x JOIN held y ON x.basket_id = y.basket_id AND x.item < y.item
GROUP BY 1, 2 HAVING count(*) > 100
