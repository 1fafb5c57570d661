-- uses: snapshot_levels
SELECT snapshot_date, page_id, pr_type, pr_level
FROM (SELECT DISTINCT snapshot_date, page_id FROM snapshot_levels)
JOIN (SELECT DISTINCT snapshot_date, pr_type FROM snapshot_levels) USING (snapshot_date)
LEFT JOIN snapshot_levels USING (snapshot_date, page_id, pr_type)
