-- uses: window_anchors, page_edit_counts
SELECT page_id, strftime(first_date, '%Y_%m_%d') AS first_date,
    revid_two_weeks_prior,
    strftime(revdate_two_weeks_prior, '%Y-%m-%dT%H:%M:%SZ') AS revdate_two_weeks_prior,
    revid_two_weeks_later,
    strftime(revdate_two_weeks_later, '%Y-%m-%dT%H:%M:%SZ') AS revdate_two_weeks_later,
    edits_before, edits_after, reverts_before, reverts_after
FROM window_anchors JOIN page_edit_counts USING (page_id, first_date)
