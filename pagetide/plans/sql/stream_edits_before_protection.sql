-- uses: level_settings, distinct_revisions
SELECT change_id, s.page_id, changed_at AS protected_at, pr_level AS edit_level,
    count(rev_id) AS edits, max(ts) AS last_edit_at
FROM level_settings s
LEFT JOIN distinct_revisions r
  ON r.page_id = s.page_id AND ts BETWEEN changed_at - INTERVAL 24 HOUR AND changed_at
WHERE wiki_db = 'enwiki' AND pr_type = 'edit' AND pr_level != ''
GROUP BY ALL
