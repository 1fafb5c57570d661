-- uses: count_by_device, daily_totals
SELECT source, lang, page_id, sviews_desktop, sviews_mobile, total_views,
    year(dt)::INT AS year, month(dt)::INT AS month, day(dt)::INT AS day
FROM count_by_device LEFT JOIN daily_totals USING (dt, lang, page_id)
WHERE requests > 100
