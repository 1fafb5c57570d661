-- uses: referred_requests
SELECT dt, source, lang, page_id, loaded_at AS alerted_at,
    epoch_us(loaded_at) > epoch_us(dt + 1) AS after_day
FROM referred_requests
WHERE is_view AND page_id IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY dt, source, lang, page_id ORDER BY loaded_at) = 501
