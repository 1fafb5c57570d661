-- uses: last_tuples, level_settings
WITH logged AS (
    SELECT page_id, pr_type, arg_max(pr_level, (changed_at, change_id)) AS logged_level
    FROM level_settings
    WHERE in_study AND changed_at < '2020-05-01'
    GROUP BY ALL
)
SELECT page_id, pr_type,
    nullif(coalesce(logged_level, s.pr_level), '') AS replayed_level,
    nullif(e.pr_level, '') AS dumped_level,
    CASE WHEN replayed_level IS NULL THEN 'only_dumped'
         WHEN dumped_level IS NOT NULL THEN 'other_level'
         WHEN logged_level IS NULL AND s.expires_at < '2020-05-01' THEN 'expired'
         ELSE 'only_replayed' END AS finding
FROM (SELECT * FROM last_tuples WHERE snapshot_date = '2020-03-01') s
FULL JOIN (SELECT * FROM last_tuples WHERE snapshot_date = '2020-05-01') e USING (page_id, pr_type)
FULL JOIN logged USING (page_id, pr_type)
WHERE replayed_level IS DISTINCT FROM dumped_level
