-- Distinct links with first sighting time and number of sightings.
SELECT src, dst, min(found_at) AS first_found_at, count(*)::BIGINT AS n_seen
FROM links GROUP BY src, dst
