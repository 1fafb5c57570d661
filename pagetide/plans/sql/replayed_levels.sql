-- uses: snapshot_levels, level_settings, cohort_pages
WITH logged AS (
    SELECT page_id, pr_type,
        arg_max(pr_level, (changed_at, change_id)) FILTER (changed_at::DATE <= first_date) AS early,
        arg_max(pr_level, (changed_at, change_id)) AS latest
    FROM level_settings JOIN cohort_pages USING (page_id)
    WHERE in_study
    GROUP BY ALL
)
SELECT page_id, pr_type,
    coalesce(early, pr_level) AS level_before, coalesce(latest, pr_level) AS level_after
FROM logged
FULL JOIN (SELECT * FROM snapshot_levels WHERE snapshot_date = '2020-03-01') USING (page_id, pr_type)
