-- Pair rules of pairs held by more than 100 baskets, with confidence and lift.
WITH one AS (
    SELECT DISTINCT ON (basket_id) basket_id, line FROM baskets
), held AS (
    SELECT DISTINCT basket_id, t AS item
    FROM one, unnest(string_split_regex(line, '[ \t\n\r\f\v]+')) AS u(t)
    WHERE t <> ''
), n AS (
    SELECT count(DISTINCT basket_id)::DOUBLE AS n FROM held
), items AS (
    SELECT item, count(*) AS support FROM held GROUP BY item
), pairs AS (
    SELECT x.item AS a, y.item AS b, count(*) AS support
    FROM held x JOIN held y ON x.basket_id = y.basket_id AND x.item < y.item
    GROUP BY 1, 2 HAVING count(*) > 100
), rules AS (
    SELECT a AS antecedent, b AS consequent, support FROM pairs
    UNION ALL
    SELECT b AS antecedent, a AS consequent, support FROM pairs
)
SELECT r.antecedent, r.consequent, r.support::BIGINT AS support,
       r.support::DOUBLE / i.support::DOUBLE AS confidence,
       (r.support::DOUBLE / i.support::DOUBLE) * (SELECT n FROM n) / c.support::DOUBLE AS lift
FROM rules r JOIN items i ON i.item = r.antecedent JOIN items c ON c.item = r.consequent
