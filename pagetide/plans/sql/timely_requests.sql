-- uses: referred_requests
SELECT source, lang, page_id, access_method, make_timestamp(epoch_us(ts)) AS ts
FROM referred_requests r
WHERE loaded_at <= r.ts + INTERVAL 24 HOUR
