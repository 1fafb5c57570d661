-- uses: cohort_pages, distinct_revisions
WITH windows AS (SELECT unnest(['36 hours', '7 days', '14 days', '1 month']) AS window_name),
anchors AS (
    SELECT window_name, page_id, first_date,
        arg_max(rev_id, (ts, rev_id)) FILTER (ts <= (first_date - window_name::INTERVAL)::DATE) AS lo,
        arg_max(rev_id, (ts, rev_id)) FILTER (ts <= (first_date + window_name::INTERVAL)::DATE) AS hi
    FROM windows, cohort_pages JOIN distinct_revisions USING (page_id)
    GROUP BY ALL
),
counted AS (
    SELECT window_name, a.page_id,
        count(*) FILTER (ts < first_date) AS earlier, count(*) FILTER (ts >= first_date) AS later
    FROM anchors a
    LEFT JOIN distinct_revisions r ON r.page_id = a.page_id AND rev_id BETWEEN lo AND hi
    WHERE lo IS NOT NULL
    GROUP BY ALL
)
SELECT window_name, count(page_id) AS pages, avg(earlier) AS mean_before, avg(later) AS mean_after
FROM windows LEFT JOIN counted USING (window_name)
GROUP BY window_name
