-- uses: cohort_pages, replayed_levels
WITH moves AS (
    SELECT page_id, sign(count(level_after) - count(level_before)) AS move
    FROM cohort_pages LEFT JOIN replayed_levels USING (page_id)
    GROUP BY page_id
),
counted AS (
    SELECT direction, count(page_id) AS pages,
        (SELECT nullif(count(*), 0) FROM cohort_pages) AS cohort
    FROM (VALUES ('same', 0), ('increased', 1), ('decreased', -1)) directions(direction, move)
    LEFT JOIN moves USING (move)
    GROUP BY direction
)
SELECT direction, pages, pages / cohort AS share,
    printf('%d (%.3f)', pages, round_even(1000 * pages / cohort, 0) / 1000) AS label
FROM counted
