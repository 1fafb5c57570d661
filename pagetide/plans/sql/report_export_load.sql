WITH split AS (SELECT *, string_split(line, chr(9)) AS f FROM report_lines),
typed AS (
    SELECT *, [TRY_CAST(split_part(x, '.', 1) AS BIGINT) FOR x IN f] AS n
    FROM split
    WHERE len(f) = 8 AND f[1] != '' AND f[3] != '' AND f[4] != ''
      AND list_bool_and([regexp_full_match(x, '([0-9]{1,18}(\.0)?)?') FOR x IN f[2:7]])
)
SELECT line_no, report_date, lang, f[1] AS source, n[2] AS page_id, n[3] AS sviews,
    n[4] AS sviewsyesterday, n[5] AS total_views, n[6] AS watchers, n[7] AS visitingwatchers,
    if(f[8] LIKE '"%"', replace(f[8][2:-2], '""', '"'), nullif(f[8], '')) AS page_title
FROM typed
