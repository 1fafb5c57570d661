-- uses: listings, page_lookup
WITH weekly AS (
    SELECT date_trunc('week', dt)::DATE AS week_start, lang, source, page_id,
        sum(sviews)::BIGINT AS sviews, count(*) AS listed_days
    FROM listings GROUP BY ALL
)
SELECT week_start, lang, source,
    row_number() OVER (PARTITION BY week_start, lang, source ORDER BY sviews DESC, page_id) AS rank,
    page_id, page_title, sviews, listed_days
FROM weekly LEFT JOIN page_lookup USING (lang, page_id)
QUALIFY rank <= 10
