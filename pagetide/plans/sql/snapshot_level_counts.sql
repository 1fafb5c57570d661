-- uses: snapshot_levels
SELECT snapshot_date, pr_type, pr_level, count(*) AS pages FROM snapshot_levels GROUP BY ALL
