-- uses: page_edit_counts, protection_states, replayed_levels, watcher_deltas
WITH gains AS (
    SELECT page_id, count(level_after) > count(level_before) AS gained
    FROM replayed_levels GROUP BY page_id
)
SELECT c.*, state_before, state_after, if(gained, 'increased', 'same') AS direction,
    watchers_delta, visitingwatchers_delta
FROM page_edit_counts c
LEFT JOIN protection_states USING (page_id)
LEFT JOIN gains USING (page_id)
LEFT JOIN watcher_deltas USING (page_id)
