-- uses: distinct_revisions, revision_response_flatten
SELECT rev_id, coalesce(s.page_id, f.page_id) AS page_id, coalesce(s.ts, f.ts) AS ts,
    if(f.page_id IS NULL, s.sha1, f.sha1) AS sha1,
    CASE WHEN s.page_id IS NULL THEN 'inserted'
         WHEN f.page_id IS NOT NULL AND f.sha1 IS DISTINCT FROM s.sha1 THEN 'updated'
         ELSE 'kept' END AS outcome
FROM distinct_revisions s FULL JOIN revision_response_flatten f USING (rev_id)
