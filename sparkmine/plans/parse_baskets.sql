-- Distinct basket ids with their sorted distinct tokens; baskets without tokens left out.
WITH one AS (
    SELECT DISTINCT ON (basket_id) basket_id, line, placed_at FROM baskets
), parsed AS (
    SELECT basket_id,
           list_sort(list_distinct(list_filter(string_split_regex(line, '[ \t\n\r\f\v]+'), lambda t: t <> ''))) AS items,
           placed_at
    FROM one WHERE line IS NOT NULL
)
SELECT basket_id, items, len(items)::INTEGER AS n_items, placed_at FROM parsed WHERE len(items) > 0
