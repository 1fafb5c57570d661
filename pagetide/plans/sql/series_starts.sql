-- uses: listings
SELECT source, lang, page_id, min(dt) AS start_date, arg_min(sviews, dt) AS start_views
FROM listings
GROUP BY ALL
