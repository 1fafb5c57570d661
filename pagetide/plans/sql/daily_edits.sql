-- uses: distinct_revisions, identity_reverts
SELECT r.page_id, r.ts::DATE AS dt, count(*) AS edits, count(undone) AS reverts
FROM distinct_revisions r LEFT JOIN identity_reverts USING (rev_id)
GROUP BY ALL
