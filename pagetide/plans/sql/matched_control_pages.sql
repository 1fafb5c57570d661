-- uses: stored_views, daily_edits
WITH page_days AS (
    SELECT DISTINCT page_id, dt AS day,
        min(dt) FILTER (sviews > 500) OVER (PARTITION BY page_id) AS first_date
    FROM stored_views
    WHERE lang = 'en' AND page_id IS NOT NULL
),
counted AS (
    SELECT page_id, day, first_date,
        sum(if(dt - day BETWEEN -14 AND -1, edits, 0))::BIGINT AS edits_before,
        sum(if(dt - day BETWEEN 0 AND 13, edits, 0))::BIGINT AS edits_after
    FROM page_days LEFT JOIN daily_edits USING (page_id)
    GROUP BY ALL
)
SELECT p.page_id, p.first_date, p.edits_before, p.edits_after, c.page_id AS control_page_id,
    c.edits_before AS control_edits_before, c.edits_after AS control_edits_after
FROM (SELECT * FROM counted WHERE day = first_date) p
LEFT JOIN (SELECT * FROM counted WHERE first_date IS NULL) c USING (day)
QUALIFY row_number() OVER (
    PARTITION BY p.page_id ORDER BY abs(p.edits_before - c.edits_before), c.page_id
) = 1
