-- uses: report_export_load
SELECT lang, page_id, report_date AS first_date, watchers, visitingwatchers
FROM report_export_load
WHERE page_id IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY lang, page_id ORDER BY report_date, source, line_no) = 1
