-- uses: page_entries, revision_response_flatten
WITH announced AS (
    SELECT page_id, TRY_CAST(split_part(continuation, '|', 2) AS BIGINT) AS next_rev_id, fetched_at
    FROM page_entries
    WHERE prop = 'revisions' AND lang = 'en' AND page_place = 1
      AND regexp_full_match(continuation, '[0-9]+\|[0-9]{1,18}')
)
SELECT page_id, next_rev_id, count(*) AS responses, max(fetched_at) AS last_fetched_at,
    next_rev_id IN (SELECT rev_id FROM page_revisions) AS stored
FROM announced
WHERE next_rev_id NOT IN (SELECT rev_id FROM revision_response_flatten)
GROUP BY page_id, next_rev_id
