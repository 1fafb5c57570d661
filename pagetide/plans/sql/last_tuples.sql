-- uses: restriction_dump_load
SELECT snapshot_date, pr_page AS page_id, pr_type, pr_level, expires_at
FROM restriction_dump_load
QUALIFY row_number() OVER (
    PARTITION BY snapshot_date, pr_page, pr_type ORDER BY line_no DESC, tuple_no DESC
) = 1
