-- uses: page_lookup, page_info_flatten
SELECT lang, page_id, page_title, watchers, visitingwatchers, fetched_at,
    CASE WHEN entries IS NULL THEN 'kept'
         WHEN count(*) OVER (PARTITION BY lang, page_id) = 1 THEN 'inserted'
         ELSE 'updated' END AS outcome
FROM (SELECT * FROM page_lookup UNION ALL BY NAME SELECT * FROM page_info_flatten)
QUALIFY row_number() OVER (
    PARTITION BY lang, page_id ORDER BY fetched_at DESC, entries NULLS FIRST
) = 1
