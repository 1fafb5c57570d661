-- uses: daily_referral_extract, stored_views, logged_days, page_lookup
WITH published AS (
    SELECT * FROM stored_views WHERE sviews > 500 AND dt NOT IN (SELECT dt FROM logged_days)
    UNION ALL
    SELECT make_date(year, month, day), source, lang, page_id,
        sviews_desktop + sviews_mobile, total_views
    FROM daily_referral_extract
    WHERE sviews_desktop + sviews_mobile > 500
)
SELECT t.dt, t.lang,
    row_number() OVER (
        PARTITION BY t.dt, t.lang ORDER BY t.sviews DESC, t.source, t.page_id NULLS LAST
    ) AS rank,
    t.source, t.page_id, nullif(p.page_title, '') AS page_title, t.sviews,
    coalesce(y.sviews::TEXT, '< 500') AS sviewsyesterday,
    t.total_views,
    if(p.watchers = 0, '< 30', p.watchers::TEXT) AS watchers,
    if(p.visitingwatchers = 0, '< 30', p.visitingwatchers::TEXT) AS visitingwatchers
FROM published t
LEFT JOIN published y
  ON y.source = t.source AND y.lang = t.lang AND y.page_id = t.page_id AND y.dt = t.dt - 1
LEFT JOIN page_lookup p ON p.lang = t.lang AND p.page_id = t.page_id
WHERE t.dt IN (SELECT dt FROM logged_days)
