-- uses: referred_requests, daily_totals
WITH per_source AS (
    SELECT dt, lang, page_id, source, count(*) AS views
    FROM referred_requests WHERE is_view GROUP BY ALL
)
SELECT dt, lang, page_id, total_views,
    coalesce(sum(views), 0)::BIGINT AS sviews,
    first(source ORDER BY views DESC, source) AS top_source,
    sviews / nullif(total_views, 0) AS share
FROM daily_totals LEFT JOIN per_source USING (dt, lang, page_id)
GROUP BY dt, lang, page_id, total_views
