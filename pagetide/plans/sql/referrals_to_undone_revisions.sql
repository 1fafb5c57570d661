-- uses: referred_requests, distinct_revisions, undone_revisions
WITH shown AS (
    SELECT page_id, epoch_us(ts) AS since, max(rev_id) AS rev_id FROM distinct_revisions GROUP BY ALL
),
readers AS (
    SELECT dt, source, page_id, epoch_us(ts) AS instant
    FROM referred_requests
    WHERE lang = 'en' AND page_id IS NOT NULL AND ts IS NOT NULL
)
SELECT dt, source, count(*) AS requests,
    count(shown.rev_id) AS with_revision,
    count(undone.rev_id) AS saw_undone,
    saw_undone / nullif(with_revision, 0) AS undone_share
FROM readers
ASOF LEFT JOIN shown ON shown.page_id = readers.page_id AND instant >= since
LEFT JOIN undone_revisions undone ON undone.rev_id = shown.rev_id
GROUP BY dt, source
