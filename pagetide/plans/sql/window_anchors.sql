-- uses: cohort_pages, distinct_revisions
SELECT page_id, first_date,
    arg_max(rev_id, (ts, rev_id)) FILTER (ts <= first_date - 14) AS revid_two_weeks_prior,
    max(ts) FILTER (ts <= first_date - 14) AS revdate_two_weeks_prior,
    arg_max(rev_id, (ts, rev_id)) FILTER (ts <= first_date + 14) AS revid_two_weeks_later,
    max(ts) FILTER (ts <= first_date + 14) AS revdate_two_weeks_later
FROM cohort_pages LEFT JOIN distinct_revisions USING (page_id)
GROUP BY page_id, first_date
