-- uses: report_export_load
SELECT report_date, lang,
    row_number() OVER (
        PARTITION BY report_date, lang ORDER BY sviews DESC, source, page_id NULLS LAST, line_no
    ) AS rank,
    source, page_id, page_title, sviews,
    if(sviewsyesterday = 0, '< 500', sviewsyesterday::TEXT) AS sviewsyesterday,
    total_views,
    if(watchers = 0, '< 30', watchers::TEXT) AS watchers,
    if(visitingwatchers = 0, '< 30', visitingwatchers::TEXT) AS visitingwatchers
FROM report_export_load
