-- uses: format_report_row
SELECT report_date, lang, count(rank) AS n_rows,
    'Traffic report for ' || report_date AS summary,
    concat_ws(
        chr(10),
        '== Top articles by platform traffic on ' || report_date || ' ==',
        'Last updated on ~~~~~', '', '{| class="wikitable sortable"',
        '!Rank', '!Platform', '!Article',
        '!Platform traffic ' || strftime(report_date, '%m-%d'),
        '!Platform traffic ' || strftime(report_date - 1, '%m-%d'),
        '!All traffic ' || strftime(report_date, '%m-%d'),
        '!Watchers', '!Visiting watchers',
        string_agg(row_text, chr(10) ORDER BY rank),
        '|}'
    ) AS page_text
FROM (SELECT DISTINCT report_date, lang FROM report_lines)
LEFT JOIN format_report_row USING (report_date, lang)
GROUP BY report_date, lang
