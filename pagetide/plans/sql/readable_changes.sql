SELECT change_id, wiki_db, page_id, page_restrictions,
    try_strptime(meta.dt, '%Y-%m-%dT%H:%M:%SZ') AS changed_at,
    wiki_db = 'enwiki' AND year = 2020 AND month >= 3 AS in_study
FROM restriction_changes
WHERE page_id IS NOT NULL AND changed_at IS NOT NULL
  AND regexp_full_match(meta.dt, '\d{4}-\d\d-\d\dT\d\d:\d\d:\d\dZ')
