-- uses: referred_requests
SELECT dt, ts, lang, page_id, access_method, host, source FROM referred_requests
