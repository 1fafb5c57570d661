-- uses: page_info_flatten
SELECT b.page_id, b.watchers, b.visitingwatchers,
    c.watchers AS current_watchers,
    c.visitingwatchers AS current_visitingwatchers,
    c.watchers - b.watchers AS watchers_delta,
    c.visitingwatchers - b.visitingwatchers AS visitingwatchers_delta,
    (b.watchers = 0) != (c.watchers = 0) AS crosses_limit
FROM watcher_baseline b LEFT JOIN page_info_flatten c ON c.page_id = b.page_id AND c.lang = 'en'
