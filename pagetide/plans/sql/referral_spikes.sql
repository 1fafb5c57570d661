-- uses: listings, stored_views
SELECT t.dt, t.source, t.lang, t.page_id, t.sviews,
    max(coalesce(y.sviews, 100)) AS baseline,
    count(y.sviews) AS stored_days,
    t.sviews / nullif(baseline, 0) AS ratio
FROM (SELECT *, unnest([1, 2, 3, 4, 5, 6, 7]) AS back FROM listings) t
LEFT JOIN stored_views y
  ON y.source = t.source AND y.lang = t.lang AND y.page_id = t.page_id AND y.dt = t.dt - back
WHERE t.dt >= (SELECT min(dt) + 7 FROM stored_views)
GROUP BY t.dt, t.source, t.lang, t.page_id, t.sviews
HAVING t.sviews >= 10 * baseline
