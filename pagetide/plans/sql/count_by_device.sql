-- uses: referred_requests
SELECT dt, source, lang, page_id,
    count(*) AS requests,
    count(*) FILTER (access_method = 'desktop') AS sviews_desktop,
    count(*) FILTER (access_method = 'mobile web') AS sviews_mobile
FROM referred_requests
GROUP BY ALL
