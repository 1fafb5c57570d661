-- uses: daily_referral_extract, stored_views, logged_days, page_info_flatten
WITH first_listings AS (
    SELECT lang, page_id, min(dt) AS first_listed
    FROM (
        SELECT dt, lang, page_id, sviews FROM stored_views
        WHERE dt NOT IN (SELECT dt FROM logged_days)
        UNION ALL
        SELECT make_date(year, month, day), lang, page_id, sviews_desktop + sviews_mobile
        FROM daily_referral_extract
    )
    WHERE sviews > 500 GROUP BY ALL
),
taken AS (
    SELECT lang, page_id, s.fetched_at::DATE AS began, e.fetched_at::DATE AS ended,
        unnest(['watchers', 'visitingwatchers']) AS metric,
        unnest([coalesce(s.watchers, 0), coalesce(s.visitingwatchers, 0)]) AS was,
        unnest([e.watchers, e.visitingwatchers]) AS became
    FROM page_info s JOIN page_info_flatten e USING (lang, page_id)
    WHERE ended > began AND s.page_title != '--' AND e.page_title != '--'
),
measured AS (
    SELECT metric, lang, (became - was) / (ended - began) AS growth,
        len([1 FOR power IN range(59) IF was >= 30::HUGEINT << power]) AS band,
        first_listed >= began AND first_listed < ended AS is_case,
        first_listed IS NULL AS is_control
    FROM taken LEFT JOIN first_listings USING (lang, page_id)
),
compared AS (
    SELECT *, avg(growth) FILTER (is_control) OVER (PARTITION BY metric, lang, band) AS peer_growth
    FROM measured
)
SELECT metric, lang,
    count(*) FILTER (is_case) AS listed_pages,
    count(peer_growth) FILTER (is_case) AS matched_pages,
    count(*) FILTER (is_control) AS control_pages,
    avg(growth) FILTER (is_case AND peer_growth IS NOT NULL) AS listed_growth,
    avg(peer_growth) FILTER (is_case) AS control_growth,
    listed_growth - control_growth AS difference
FROM compared GROUP BY metric, lang
