-- uses: count_by_device, daily_totals, logged_days
WITH calendar AS (
    SELECT unnest(generate_series(min(dt), max(dt), INTERVAL 1 DAY))::DATE AS dt, min(dt) AS start
    FROM logged_days
),
stored AS (
    SELECT * FROM count_by_device LEFT JOIN daily_totals USING (dt, lang, page_id)
    WHERE requests > 20
)
SELECT dt, if(dt - start < 3, 1, 2) AS run_no,
    count(source) AS n_rows,
    coalesce(sum(sviews_desktop), 0)::BIGINT AS sviews_desktop,
    coalesce(sum(sviews_mobile), 0)::BIGINT AS sviews_mobile,
    count(source) - count(total_views) AS without_total
FROM calendar LEFT JOIN stored USING (dt)
GROUP BY dt, start
