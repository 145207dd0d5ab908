-- Precision and recall of the first k suggestions when a fifth of the friendships is hidden.
WITH one AS (
    SELECT DISTINCT ON (user_id) user_id, friends FROM friend_lists
), toks AS (
    SELECT user_id, list_filter(list_transform(string_split(coalesce(friends, ''), ','),
                                               lambda t: regexp_replace(t, '^\s+|\s+$', '', 'g')),
                                lambda t: t <> '') AS ts
    FROM one
), good AS (
    SELECT user_id, ts FROM toks
    WHERE len(list_filter(ts, lambda t: NOT regexp_full_match(t, '[+-]?[0-9]+'))) = 0
), edges AS (
    SELECT DISTINCT user_id, CAST(t AS BIGINT) AS friend_id
    FROM good, unnest(ts) AS u(t)
    WHERE CAST(t AS BIGINT) <> user_id
), kept AS (
    SELECT * FROM edges WHERE (user_id + friend_id) % 5 <> 0
), hidden AS (
    SELECT * FROM edges WHERE (user_id + friend_id) % 5 = 0
), counts AS (
    SELECT a.friend_id AS user_id, b.friend_id AS candidate_id, count(*) AS mutual
    FROM kept a JOIN kept b ON a.user_id = b.user_id AND a.friend_id <> b.friend_id
    GROUP BY 1, 2
), ranked AS (
    SELECT user_id, candidate_id,
           row_number() OVER (PARTITION BY user_id ORDER BY mutual DESC, candidate_id) AS rk
    FROM counts c ANTI JOIN kept e ON e.user_id = c.user_id AND e.friend_id = c.candidate_id
), scored AS (
    SELECT r.rk, h.user_id IS NOT NULL AS hit
    FROM ranked r LEFT JOIN hidden h ON h.user_id = r.user_id AND h.friend_id = r.candidate_id
    WHERE r.rk <= 10
), totals AS (
    SELECT k, (SELECT count(*) FROM hidden) AS n_hidden,
           count(rk) AS n_suggested, count(*) FILTER (hit) AS hits
    FROM range(1, 11) AS g(k) LEFT JOIN scored ON rk <= k
    GROUP BY k
)
SELECT k::INTEGER AS k, n_hidden, n_suggested, hits,
       coalesce(hits / nullif(n_suggested, 0), 0)::DOUBLE AS precision_at_k,
       coalesce(hits / nullif(n_hidden, 0), 0)::DOUBLE AS recall_at_k
FROM totals
