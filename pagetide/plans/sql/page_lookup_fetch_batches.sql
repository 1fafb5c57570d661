-- uses: listings
WITH wanted AS (
    SELECT lang, page_id,
        (row_number() OVER (PARTITION BY lang ORDER BY page_id) + 49) // 50 AS batch_no
    FROM (SELECT lang, page_id, max(dt) AS last_listed FROM listings GROUP BY ALL)
    LEFT JOIN page_info USING (lang, page_id)
    WHERE fetched_at IS NULL OR epoch_us(fetched_at) < epoch_us(last_listed)
)
SELECT lang, batch_no, count(*) AS pages, string_agg(page_id, '|' ORDER BY page_id) AS page_ids
FROM wanted
GROUP BY lang, batch_no
