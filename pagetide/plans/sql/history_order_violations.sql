-- uses: distinct_revisions
WITH paired AS (
    SELECT r.*, p.rev_id AS previous_rev_id, p.ts AS previous_ts
    FROM distinct_revisions r
    LEFT JOIN distinct_revisions p ON p.page_id = r.page_id AND p.place = r.place - 1
)
SELECT rev_id, 'time_backwards' AS problem, page_id, ts, previous_rev_id, previous_ts
FROM paired WHERE ts < previous_ts
UNION ALL
SELECT rev_id, 'no_hash', page_id, ts, previous_rev_id, previous_ts
FROM paired WHERE sha1 IS NULL
