-- uses: restriction_dump_load, cohort_pages
SELECT snapshot_date, page_id, pr_type, arg_max(pr_level, (line_no, tuple_no)) AS pr_level
FROM restriction_dump_load JOIN cohort_pages ON page_id = pr_page
WHERE expires_at IS NULL OR expires_at >= first_date
GROUP BY ALL
