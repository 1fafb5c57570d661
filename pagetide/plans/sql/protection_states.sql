-- uses: cohort_pages, replayed_levels
WITH pairs AS (
    SELECT page_id, pr_type, level_before IS DISTINCT FROM level_after AS changed,
        pr_type || '=' || level_before AS was, pr_type || '=' || level_after AS became
    FROM replayed_levels
)
SELECT page_id, first_date,
    string_agg(was, ';' ORDER BY pr_type) AS state_before,
    string_agg(became, ';' ORDER BY pr_type) AS state_after,
    string_agg(became, ';' ORDER BY pr_type) FILTER (changed) AS added,
    string_agg(was, ';' ORDER BY pr_type) FILTER (changed) AS removed
FROM cohort_pages LEFT JOIN pairs USING (page_id)
GROUP BY page_id, first_date
