-- uses: cohort_pages, listings, report_export_load
SELECT page_id, first_date, origin
FROM (
    SELECT page_id, first_date, 'cohort' AS origin, 1 AS turn FROM cohort_pages
    UNION ALL
    SELECT page_id, dt, 'history', 2 FROM listings WHERE lang = 'en'
    UNION ALL
    SELECT page_id, report_date, 'export', 3 FROM report_export_load WHERE lang = 'en'
)
WHERE page_id IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY page_id ORDER BY first_date, turn) = 1
