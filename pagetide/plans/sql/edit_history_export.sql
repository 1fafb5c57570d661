-- uses: window_anchors, history_between
WITH nested AS (
    SELECT page_id, list({'rev_id': rev_id, 'ts': ts, 'sha1': sha1} ORDER BY rev_id) AS revisions
    FROM history_between GROUP BY page_id
)
SELECT window_anchors.*,
    CASE WHEN revid_two_weeks_prior IS NOT NULL THEN coalesce(len(revisions), 0) END AS n_revisions,
    CASE WHEN revid_two_weeks_prior IS NOT NULL THEN coalesce(revisions, []) END AS history
FROM window_anchors LEFT JOIN nested USING (page_id)
