-- uses: listings, distinct_revisions
SELECT dt, l.page_id, rev_id, ts AS rev_ts, date_sub('second', ts, dt::TIMESTAMP) AS age_seconds
FROM (SELECT DISTINCT dt, page_id FROM listings WHERE lang = 'en') l
LEFT JOIN distinct_revisions r ON r.page_id = l.page_id AND ts <= dt
QUALIFY row_number() OVER (PARTITION BY dt, l.page_id ORDER BY ts DESC, rev_id DESC) = 1
