-- uses: level_settings
WITH decisive AS (
    SELECT * FROM level_settings
    QUALIFY change_id = max(change_id) OVER (PARTITION BY wiki_db, page_id, pr_type, changed_at)
),
turns AS (
    SELECT * FROM decisive
    WINDOW history AS (PARTITION BY wiki_db, page_id, pr_type ORDER BY changed_at)
    QUALIFY pr_level IS DISTINCT FROM lag(pr_level) OVER history
)
SELECT wiki_db, page_id, pr_type, changed_at AS valid_from,
    lead(changed_at) OVER (PARTITION BY wiki_db, page_id, pr_type ORDER BY changed_at) AS valid_to,
    pr_level, change_id
FROM turns
