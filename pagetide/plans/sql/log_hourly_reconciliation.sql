-- uses: daily_totals
WITH counted AS (
    SELECT make_date(year, month, day) AS dt, normalized_host.project AS lang, page_id,
        count(*) AS logged
    FROM request_log
    WHERE is_pageview AND normalized_host.project_class = 'encyclopedia' AND lang IS NOT NULL
      AND page_id IS NOT NULL AND namespace_id = 0 AND agent_type = 'user'
    GROUP BY ALL
)
SELECT dt, lang, page_id, logged, total_views,
    logged - coalesce(total_views, 0) AS shortfall,
    if(total_views IS NULL, 'missing', 'short') AS finding
FROM counted LEFT JOIN daily_totals USING (dt, lang, page_id)
WHERE total_views IS NULL OR total_views < logged
