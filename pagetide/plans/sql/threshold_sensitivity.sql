-- uses: count_by_device
SELECT lang, threshold,
    count(*) FILTER (requests > threshold) AS retained_rows,
    count(*) FILTER (sviews > threshold) AS published_rows,
    count(DISTINCT page_id) FILTER (sviews > threshold) AS published_pages,
    coalesce(sum(sviews) FILTER (sviews > threshold), 0)::BIGINT AS published_views,
    published_views / nullif(sum(sviews), 0) AS view_share
FROM (
    SELECT *, sviews_desktop + sviews_mobile AS sviews, unnest([20, 100, 500, 1000]) AS threshold
    FROM count_by_device
)
GROUP BY lang, threshold
