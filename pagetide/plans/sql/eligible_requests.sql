-- uses: parsed_requests
SELECT dt, lang, page_id, access_method, referer FROM parsed_requests WHERE eligible
