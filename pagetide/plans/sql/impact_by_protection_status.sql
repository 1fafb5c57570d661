-- uses: page_edit_counts, replayed_levels, watcher_deltas
WITH pages AS (
    SELECT *,
        CASE WHEN level_before != '' AND level_after != '' THEN 'always'
             WHEN level_after != '' THEN 'became'
             WHEN level_before != '' THEN 'lifted'
             ELSE 'neither' END AS status
    FROM page_edit_counts
    LEFT JOIN (SELECT * FROM replayed_levels WHERE pr_type = 'edit') USING (page_id)
    LEFT JOIN watcher_deltas USING (page_id)
)
SELECT status, count(page_id) AS pages, count(edits_before) AS with_history,
    avg(edits_before) AS edits_before, avg(edits_after) AS edits_after,
    avg(reverts_before) AS reverts_before, avg(reverts_after) AS reverts_after,
    avg(watchers_delta) AS watchers_delta
FROM (SELECT unnest(['always', 'became', 'lifted', 'neither']) AS status)
LEFT JOIN pages USING (status)
GROUP BY status
