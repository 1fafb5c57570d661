-- uses: report_export_load
SELECT lang, page_id, min(report_date) AS first_date, max(report_date) AS last_date,
    count(DISTINCT report_date) AS report_days,
    first(source ORDER BY report_date, sviews DESC, source) AS first_source
FROM report_export_load
WHERE page_id IS NOT NULL
GROUP BY lang, page_id
