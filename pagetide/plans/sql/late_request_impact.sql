-- uses: referred_requests
SELECT dt, source, lang, page_id,
    count(*) AS requests,
    count(*) FILTER (late) AS late_requests,
    count(*) FILTER (is_view) AS sviews,
    count(*) FILTER (is_view AND NOT late) AS sviews_on_time,
    requests - late_requests <= 100 AS newly_retained,
    sviews > 500 AND sviews_on_time <= 500 AS newly_published
FROM (SELECT *, epoch_us(loaded_at) > epoch_us(dt + 1) AS late FROM referred_requests)
GROUP BY dt, source, lang, page_id
HAVING requests > 100 AND late_requests > 0
