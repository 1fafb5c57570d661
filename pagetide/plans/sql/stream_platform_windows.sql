-- uses: timely_requests
SELECT time_bucket(INTERVAL 15 MINUTE, ts) - to_minutes(back) AS window_start, source, lang,
    count(*) AS requests,
    count(*) FILTER (access_method = 'mobile web') AS sviews_mobile
FROM (SELECT *, unnest([0, 15, 30, 45]) AS back FROM timely_requests)
GROUP BY ALL
