-- uses: daily_referral_extract, stored_views, logged_days
WITH versions AS (
    SELECT *, make_date(year, month, day) AS dt, sviews_desktop + sviews_mobile AS sviews
    FROM (
        SELECT *, true AS is_stored FROM referral_history
        UNION ALL BY NAME
        SELECT *, false AS is_stored FROM daily_referral_extract
    )
)
SELECT dt, source, lang, page_id,
    CASE WHEN count(*) = 2 THEN 'changed'
         WHEN bool_or(is_stored) THEN 'obsolete'
         ELSE 'missing' END AS finding,
    max(sviews) FILTER (is_stored) AS stored_sviews,
    max(sviews) FILTER (NOT is_stored) AS fresh_sviews,
    max(sviews) > 500 AS changes_report
FROM versions
WHERE dt IN (SELECT dt FROM logged_days INTERSECT SELECT dt FROM stored_views)
GROUP BY dt, source, lang, page_id
HAVING count(*) = count(DISTINCT (sviews_desktop, sviews_mobile, total_views))
