-- uses: listings, level_settings, last_tuples
SELECT dt, page_id, page_title, sum(sviews)::BIGINT AS sviews, count(*) AS sources
FROM listings l JOIN page_info USING (lang, page_id)
WHERE lang = 'en' AND page_title IS NOT NULL AND coalesce(visitingwatchers < 30, true)
  AND coalesce(
    (
        SELECT arg_max(pr_level, (changed_at, change_id)) FROM level_settings s
        WHERE in_study AND s.page_id = l.page_id AND pr_type = 'edit' AND changed_at::DATE <= dt
    ),
    (
        SELECT pr_level FROM last_tuples t
        WHERE snapshot_date = '2020-03-01' AND t.page_id = l.page_id AND pr_type = 'edit'
          AND (expires_at IS NULL OR expires_at >= dt)
    ),
    ''
  ) = ''
GROUP BY ALL
