SELECT change_id, page_id, meta.dt AS log_timestamp,
    CASE WHEN page_restrictions IS NOT NULL THEN coalesce(array_to_string(
        [concat(e.key, '=', e.value) FOR e IN list_sort(map_entries(page_restrictions))], ';'
    ), '') END AS restrictions
FROM restriction_changes
WHERE wiki_db = 'enwiki' AND year = 2020 AND month >= 3
