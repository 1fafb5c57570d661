-- uses: distinct_revisions
SELECT rev_id, page_id, ts,
    lag(rev_id) OVER same_content AS restored_rev_id,
    (place - lag(place) OVER same_content - 1)::INT AS undone
FROM distinct_revisions
WHERE sha1 IS NOT NULL
WINDOW same_content AS (PARTITION BY page_id, sha1 ORDER BY rev_id)
QUALIFY undone BETWEEN 1 AND 15
