-- Unordered item triples held by more than 100 distinct baskets.
WITH one AS (
    SELECT DISTINCT ON (basket_id) basket_id, line FROM baskets
), held AS (
    SELECT DISTINCT basket_id, t AS item
    FROM one, unnest(string_split_regex(line, '[ \t\n\r\f\v]+')) AS u(t)
    WHERE t <> ''
), pairs AS (
    SELECT x.item AS a, y.item AS b
    FROM held x JOIN held y ON x.basket_id = y.basket_id AND x.item < y.item
    GROUP BY 1, 2 HAVING count(*) > 100
), fheld AS (
    SELECT * FROM held WHERE item IN (SELECT a FROM pairs UNION SELECT b FROM pairs)
)
SELECT x.item AS item_a, y.item AS item_b, z.item AS item_c, count(*)::BIGINT AS support
FROM fheld x
JOIN fheld y ON x.basket_id = y.basket_id AND x.item < y.item
JOIN fheld z ON x.basket_id = z.basket_id AND y.item < z.item
GROUP BY 1, 2, 3 HAVING count(*) > 100
