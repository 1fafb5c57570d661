SELECT make_date(year, month, day) AS dt,
    regexp_replace(project, '\.encyclopedia$', '') AS lang,
    page_id,
    sum(view_count)::BIGINT AS total_views
FROM hourly_views
WHERE ends_with(project, '.encyclopedia')
  AND page_id IS NOT NULL AND namespace_id = 0 AND agent_type = 'user'
GROUP BY ALL
