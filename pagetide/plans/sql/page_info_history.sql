-- uses: report_export_load, page_entries
WITH seen(lang, page_id, seen_at, trust, record, place, origin, title, watchers, visiting) AS (
    SELECT lang, page_id, (report_date + 1)::TIMESTAMP, 0, line_no, 0, 'report',
        page_title, watchers, visitingwatchers
    FROM report_export_load
    WHERE page_id IS NOT NULL AND page_title IS NOT NULL
      AND watchers IS NOT NULL AND visitingwatchers IS NOT NULL
    UNION ALL
    SELECT lang, page_id, fetched_at, 1, 0, 0, 'lookup',
        coalesce(page_title, '--'), coalesce(watchers, 0), coalesce(visitingwatchers, 0)
    FROM page_info
    UNION ALL
    SELECT lang, page_id, fetched_at, 2, response_id, page_place, 'response',
        coalesce(page ->> '$.title', '--'),
        if(json_type(page, '$.watchers') LIKE '%BIGINT', (page ->> '$.watchers')::BIGINT, 0),
        if(
            json_type(page, '$.visitingwatchers') LIKE '%BIGINT',
            (page ->> '$.visitingwatchers')::BIGINT,
            0
        )
    FROM page_entries WHERE prop = 'info'
),
counting AS (
    SELECT * FROM seen
    QUALIFY row_number() OVER (
        PARTITION BY lang, page_id, seen_at ORDER BY trust DESC, record DESC, place DESC
    ) = 1
),
islands AS (
    SELECT *,
        row_number() OVER (PARTITION BY lang, page_id ORDER BY seen_at)
        - row_number() OVER (PARTITION BY lang, page_id, title, watchers, visiting ORDER BY seen_at)
        AS island
    FROM counting
),
versions AS (
    SELECT lang, page_id, title, watchers, visiting, island,
        min(seen_at) AS valid_from, max(seen_at) AS last_seen, arg_min(origin, seen_at) AS origin
    FROM islands GROUP BY ALL
)
SELECT lang, page_id, valid_from,
    lead(valid_from) OVER (PARTITION BY lang, page_id ORDER BY valid_from) AS valid_to,
    last_seen, title AS page_title, watchers, visiting AS visitingwatchers, origin
FROM versions
