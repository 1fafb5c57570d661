-- uses: window_anchors, history_between
WITH placed AS (
    SELECT *, row_number() OVER (PARTITION BY page_id, is_before ORDER BY rev_id) AS place
    FROM history_between
),
judged AS (
    SELECT *,
        sha1 IS NOT NULL AND place - lag(place) OVER same_content BETWEEN 2 AND 16 AS is_revert
    FROM placed
    WINDOW same_content AS (PARTITION BY page_id, is_before, sha1 ORDER BY rev_id)
),
counted AS (
    SELECT page_id,
        count(*) FILTER (is_before) AS edits_before,
        count(*) FILTER (NOT is_before) AS edits_after,
        count(*) FILTER (is_before AND is_revert) AS reverts_before,
        count(*) FILTER (NOT is_before AND is_revert) AS reverts_after
    FROM window_anchors LEFT JOIN judged USING (page_id)
    WHERE revid_two_weeks_prior IS NOT NULL
    GROUP BY page_id
)
SELECT page_id, first_date, edits_before, edits_after, reverts_before, reverts_after
FROM window_anchors LEFT JOIN counted USING (page_id)
