-- Each distinct link weighted by one over its source page's out-degree.
WITH e AS (SELECT DISTINCT src, dst FROM links)
SELECT e.src, e.dst, 1.0::DOUBLE / count(*) OVER (PARTITION BY e.src) AS prob FROM e
