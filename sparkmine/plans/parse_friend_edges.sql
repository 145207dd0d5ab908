-- Directed friendship edges from lists without unreadable ids; self and repeats dropped.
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
)
SELECT DISTINCT user_id, CAST(t AS BIGINT) AS friend_id
FROM good, unnest(ts) AS u(t)
WHERE CAST(t AS BIGINT) <> user_id
