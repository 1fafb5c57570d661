-- uses: listings, daily_edits, undone_revisions
SELECT dt, page_id, sviews, edits, reverts, reverts_undone
FROM (
    SELECT dt, page_id, sum(sviews)::BIGINT AS sviews FROM listings WHERE lang = 'en' GROUP BY ALL
)
JOIN daily_edits USING (dt, page_id)
JOIN (
    SELECT ts::DATE AS dt, page_id, count(*) AS reverts_undone
    FROM undone_revisions WHERE was_revert GROUP BY ALL
) USING (dt, page_id)
