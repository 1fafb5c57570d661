-- uses: readable_changes
SELECT DISTINCT change_id, wiki_db, page_id, changed_at, in_study,
    entry.key AS pr_type, coalesce(entry.value, '') AS pr_level
FROM (SELECT *, unnest(map_entries(page_restrictions)) AS entry FROM readable_changes)
