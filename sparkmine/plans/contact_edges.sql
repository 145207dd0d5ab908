-- One undirected edge per contact observation with both ends.
SELECT least(src, dst) AS lo, greatest(src, dst) AS hi, seen_at FROM contacts WHERE dst IS NOT NULL
