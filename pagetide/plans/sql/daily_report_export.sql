-- uses: stored_views, listings, page_lookup
SELECT t.dt, t.lang, t.source, t.page_id, t.sviews, coalesce(y.sviews, 0) AS sviewsyesterday,
    t.total_views, p.watchers, p.visitingwatchers, nullif(p.page_title, '') AS page_title
FROM stored_views t
LEFT JOIN listings y
  ON y.source = t.source AND y.lang = t.lang AND y.page_id = t.page_id AND y.dt = t.dt - 1
LEFT JOIN page_lookup p ON p.lang = t.lang AND p.page_id = t.page_id
WHERE t.sviews > 500
