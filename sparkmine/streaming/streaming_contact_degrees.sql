-- Distinct contact partners per account with first and last sighting.
WITH e AS (SELECT src, dst, seen_at FROM contacts WHERE dst IS NOT NULL AND src <> dst),
ends AS (SELECT src AS a, dst AS b, seen_at FROM e UNION ALL SELECT dst, src, seen_at FROM e)
SELECT a AS account_id, count(DISTINCT b)::BIGINT AS partners,
       min(seen_at) AS first_seen_at, max(seen_at) AS last_seen_at
FROM ends GROUP BY a
