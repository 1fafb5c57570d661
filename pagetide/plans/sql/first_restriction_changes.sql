-- uses: scope_change_log
SELECT
    row_number() OVER (ORDER BY page_id NULLS FIRST, log_timestamp NULLS FIRST, change_id) AS row_no,
    *
FROM scope_change_log
QUALIFY row_no <= 100000
