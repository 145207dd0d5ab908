-- Degree of every account in the contact multigraph (a self-loop counts 2).
WITH e AS (SELECT src, dst FROM contacts WHERE dst IS NOT NULL)
SELECT id, count(*)::BIGINT AS degree
FROM (SELECT src AS id FROM e UNION ALL SELECT dst AS id FROM e)
GROUP BY id
