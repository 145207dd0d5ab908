-- Top ten mutual-friend suggestions per user (empty list when none).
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
), counts AS (
    SELECT a.friend_id AS user_id, b.friend_id AS candidate_id, count(*) AS mutual
    FROM edges a JOIN edges b ON a.user_id = b.user_id AND a.friend_id <> b.friend_id
    GROUP BY 1, 2
), cands AS (
    SELECT c.* FROM counts c
    ANTI JOIN edges e ON e.user_id = c.user_id AND e.friend_id = c.candidate_id
), ranked AS (
    SELECT user_id, candidate_id,
           row_number() OVER (PARTITION BY user_id ORDER BY mutual DESC, candidate_id) AS rk
    FROM cands
), users AS (
    SELECT user_id FROM edges UNION SELECT user_id FROM cands
)
SELECT u.user_id,
       coalesce((SELECT list(r.candidate_id ORDER BY r.rk) FROM ranked r
                 WHERE r.user_id = u.user_id AND r.rk <= 10), []::BIGINT[]) AS suggestions
FROM users u
