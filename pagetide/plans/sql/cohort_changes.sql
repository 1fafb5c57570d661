-- uses: level_settings, cohort_pages
SELECT page_id, first_date, pr_type, changed_at::DATE AS dt, pr_level, change_id
FROM level_settings JOIN cohort_pages USING (page_id)
WHERE in_study
QUALIFY row_number() OVER (
    PARTITION BY page_id, pr_type, dt ORDER BY changed_at DESC, change_id DESC
) = 1
