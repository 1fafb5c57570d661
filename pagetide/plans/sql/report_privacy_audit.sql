-- uses: report_export_load
SELECT line_no, finding, report_date, lang, source, page_id
FROM (
    SELECT *, 'low_views' AS finding FROM report_export_load WHERE sviews <= 500
    UNION ALL
    SELECT *, 'low_previous' FROM report_export_load WHERE sviewsyesterday BETWEEN 1 AND 500
    UNION ALL
    SELECT *, 'over_total' FROM report_export_load WHERE sviews > total_views
    UNION ALL
    SELECT *, 'repeated' FROM report_export_load
    QUALIFY row_number() OVER (PARTITION BY report_date, lang, source, page_id ORDER BY line_no) > 1
)
