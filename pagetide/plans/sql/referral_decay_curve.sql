-- uses: series_starts, stored_views
WITH observed AS (
    SELECT *, start_date + day_offset AS dt
    FROM (SELECT *, unnest(range(15))::INT AS day_offset FROM series_starts)
    WHERE dt <= (SELECT max(dt) FROM stored_views)
)
SELECT source, day_offset, count(*) AS series,
    count(*) FILTER (sviews > 500) AS still_listed,
    avg(coalesce(sviews, 0) / start_views) AS mean_ratio,
    median(coalesce(sviews, 0) / start_views) AS median_ratio
FROM observed LEFT JOIN stored_views USING (source, lang, page_id, dt)
GROUP BY source, day_offset
