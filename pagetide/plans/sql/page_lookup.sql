SELECT lang, page_id,
    coalesce(page_title, '--') AS page_title,
    coalesce(watchers, 0) AS watchers,
    coalesce(visitingwatchers, 0) AS visitingwatchers,
    fetched_at
FROM page_info
