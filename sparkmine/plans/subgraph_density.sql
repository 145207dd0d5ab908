-- Vertex count, edge count and density of the whole contact multigraph.
WITH e AS (SELECT src, dst FROM contacts WHERE dst IS NOT NULL),
v AS (SELECT src AS id FROM e UNION SELECT dst FROM e)
SELECT (SELECT count(*) FROM v)::BIGINT AS n_vertices,
       (SELECT count(*) FROM e)::BIGINT AS n_edges,
       coalesce((SELECT count(*) FROM e)::DOUBLE / nullif((SELECT count(*) FROM v), 0), 0.0) AS density
