-- uses: snapshot_levels
SELECT snapshot_date, page_id,
    string_agg(pr_type || '=' || pr_level, ';' ORDER BY pr_type) AS state,
    count(*)::INT AS n_types,
    max(pr_level) FILTER (pr_type = 'edit') AS edit_level,
    max(pr_level) FILTER (pr_type = 'move') AS move_level
FROM snapshot_levels
GROUP BY snapshot_date, page_id
