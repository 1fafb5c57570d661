-- uses: parsed_requests
SELECT dt, ts, loaded_at, lang, page_id, access_method, is_view, referer, host, source
FROM parsed_requests
WHERE eligible AND screened AND source IS NOT NULL
