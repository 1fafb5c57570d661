-- uses: answered_pages
SELECT *, TRY_CAST(page ->> '$.pageid' AS BIGINT) AS page_id
FROM answered_pages
WHERE json_type(page, '$.pageid') IN ('BIGINT', 'UBIGINT') AND page_id IS NOT NULL
