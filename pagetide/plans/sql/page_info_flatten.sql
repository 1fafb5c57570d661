-- uses: page_entries
SELECT lang, page_id,
    coalesce(page ->> '$.title', '--') AS page_title,
    if(json_type(page, '$.watchers') LIKE '%BIGINT', (page ->> '$.watchers')::BIGINT, 0) AS watchers,
    if(
        json_type(page, '$.visitingwatchers') LIKE '%BIGINT',
        (page ->> '$.visitingwatchers')::BIGINT,
        0
    ) AS visitingwatchers,
    fetched_at,
    count(*) OVER (PARTITION BY lang, page_id) AS entries
FROM page_entries
WHERE prop = 'info'
QUALIFY row_number() OVER (
    PARTITION BY lang, page_id ORDER BY fetched_at DESC, response_id DESC, page_place DESC
) = 1
