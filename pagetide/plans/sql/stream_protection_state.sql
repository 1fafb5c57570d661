-- uses: level_settings
SELECT wiki_db, page_id, pr_type, pr_level, changed_at, change_id
FROM level_settings
QUALIFY row_number() OVER (
    PARTITION BY wiki_db, page_id, pr_type ORDER BY changed_at DESC, change_id DESC
) = 1
