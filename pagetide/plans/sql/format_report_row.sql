-- uses: report_ranked_masked
SELECT report_date, lang, rank,
    concat(
        E'|-\n|', rank, E'\n|', source, E'\n|[[w:', page_title, '|', page_title, E']]\n|', sviews,
        E'\n|', sviewsyesterday, E'\n|', total_views, E'\n|', watchers, E'\n|', visitingwatchers
    ) AS row_text
FROM report_ranked_masked
