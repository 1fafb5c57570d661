-- uses: series_starts
WITH starts AS (SELECT *, count(*) OVER (PARTITION BY source) AS reach FROM series_starts)
SELECT a.source AS source_a, b.source AS source_b,
    count(*) AS shared_pages,
    count(*) FILTER (a.start_date < b.start_date) AS a_first,
    count(*) FILTER (a.start_date > b.start_date) AS b_first,
    count(*) FILTER (a.start_date = b.start_date) AS same_day,
    avg(b.start_date - a.start_date) AS mean_lag_days,
    count(*) / (a.reach + b.reach - count(*)) AS overlap
FROM starts a JOIN starts b ON a.lang = b.lang AND a.page_id = b.page_id AND a.source < b.source
GROUP BY a.source, b.source, a.reach, b.reach
