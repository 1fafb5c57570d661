-- uses: report_export_load
WITH entries AS (
    SELECT report_date AS dt, source, lang, page_id,
        max(sviews) AS sviews, max(sviewsyesterday) AS claimed
    FROM report_export_load
    WHERE page_id IS NOT NULL
    GROUP BY ALL
)
SELECT t.dt, t.source, t.lang, t.page_id,
    CASE WHEN t.claimed = 0 THEN 'withheld_but_published'
         WHEN coalesce(y.sviews, 0) = 0 THEN 'never_published'
         ELSE 'other_count' END AS finding
FROM entries t
LEFT JOIN entries y
  ON y.source = t.source AND y.lang = t.lang AND y.page_id = t.page_id AND y.dt = t.dt - 1
WHERE t.claimed != coalesce(y.sviews, 0)
  AND EXISTS (SELECT 1 FROM report_lines r WHERE r.lang = t.lang AND r.report_date = t.dt - 1)
