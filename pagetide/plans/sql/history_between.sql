-- uses: window_anchors, distinct_revisions
SELECT page_id, rev_id, ts, sha1, ts < first_date AS is_before
FROM window_anchors JOIN distinct_revisions USING (page_id)
WHERE rev_id BETWEEN revid_two_weeks_prior AND revid_two_weeks_later
