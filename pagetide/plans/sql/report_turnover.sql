-- uses: listings, stored_views
WITH pages AS (SELECT lang, page_id, list(dt) AS days FROM listings GROUP BY ALL),
calendar AS (
    SELECT unnest(generate_series(min(dt), max(dt), INTERVAL 1 DAY))::DATE AS dt FROM stored_views
)
SELECT dt, lang,
    count(*) FILTER (dt IN days) AS listed_pages,
    count(*) FILTER (dt = list_min(days)) AS new_pages,
    count(*) FILTER (dt IN days AND dt - 1 IN days) AS staying_pages,
    listed_pages - new_pages - staying_pages AS returning_pages,
    count(*) FILTER (dt NOT IN days AND dt - 1 IN days) AS dropped_pages
FROM calendar, pages
GROUP BY dt, lang
