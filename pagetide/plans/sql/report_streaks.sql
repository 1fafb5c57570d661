-- uses: listings, stored_views
WITH marked AS (
    SELECT *, lag(dt) OVER series IS DISTINCT FROM dt - 1 AS begins
    FROM listings WINDOW series AS (PARTITION BY source, lang, page_id ORDER BY dt)
),
started AS (
    SELECT *, max(dt) FILTER (begins) OVER series AS start_date
    FROM marked WINDOW series AS (PARTITION BY source, lang, page_id ORDER BY dt)
)
SELECT source, lang, page_id, start_date, max(dt) AS end_date, count(*) AS days,
    sum(sviews)::BIGINT AS sviews,
    first(dt ORDER BY started.sviews DESC, dt) AS peak_date,
    max(dt) = (SELECT max(dt) FROM stored_views) AS ongoing
FROM started
GROUP BY source, lang, page_id, start_date
