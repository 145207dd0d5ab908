-- Distinct linking pages and first link time per linked page, self-links ignored.
SELECT dst AS page_id, count(DISTINCT src)::BIGINT AS in_links, min(found_at) AS first_linked_at
FROM links WHERE src <> dst GROUP BY dst
