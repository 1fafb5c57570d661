-- uses: distinct_revisions, cohort_pages
SELECT page_id, rev_id, ts AS created_at,
    count(*) OVER (PARTITION BY page_id) AS revisions,
    (first_date - ts::DATE)::INT AS age_days
FROM distinct_revisions LEFT JOIN cohort_pages USING (page_id)
QUALIFY row_number() OVER (PARTITION BY page_id ORDER BY ts, rev_id) = 1
