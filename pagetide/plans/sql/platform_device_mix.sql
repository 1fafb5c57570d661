-- uses: referred_requests
SELECT dt, lang, source,
    count(*) AS requests,
    count(*) FILTER (access_method = 'desktop') AS sviews_desktop,
    count(*) FILTER (access_method = 'mobile web') AS sviews_mobile,
    count(*) FILTER (NOT is_view) AS other_access,
    count(DISTINCT page_id) AS pages,
    sviews_mobile / nullif(sviews_desktop + sviews_mobile, 0) AS mobile_share
FROM referred_requests
GROUP BY dt, lang, source
