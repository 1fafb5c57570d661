-- uses: stored_views, daily_edits
WITH metrics AS (SELECT unnest(['edits', 'reverts']) AS metric),
pages AS (
    SELECT page_id, max(sviews) > 500 AS listed,
        if(listed, min(dt) FILTER (sviews > 500), min(dt) FILTER (sviews > 400)) AS index_day
    FROM stored_views
    WHERE lang = 'en' AND page_id IS NOT NULL
    GROUP BY page_id
    HAVING max(sviews) BETWEEN 401 AND 600
),
counted AS (
    SELECT metric, page_id, listed,
        sum(if(dt - index_day BETWEEN -14 AND -1, if(metric = 'edits', edits, reverts), 0)) AS earlier,
        sum(if(dt - index_day BETWEEN 0 AND 13, if(metric = 'edits', edits, reverts), 0)) AS later
    FROM metrics, pages LEFT JOIN daily_edits USING (page_id)
    GROUP BY ALL
)
SELECT metric,
    count(*) FILTER (listed) AS listed_pages,
    count(*) FILTER (NOT listed) AS control_pages,
    avg(earlier) FILTER (listed) AS listed_before,
    avg(later) FILTER (listed) AS listed_after,
    avg(earlier) FILTER (NOT listed) AS control_before,
    avg(later) FILTER (NOT listed) AS control_after,
    (listed_after - listed_before) - (control_after - control_before) AS difference
FROM metrics LEFT JOIN counted USING (metric)
GROUP BY metric
