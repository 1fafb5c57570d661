-- uses: listings
WITH ranked AS (
    SELECT *, row_number() OVER (PARTITION BY dt, lang ORDER BY sviews DESC, source, page_id) AS rank
    FROM listings
)
SELECT t.dt, t.lang, t.source, t.page_id, t.sviews, t.rank,
    y.sviews AS previous_sviews, y.rank AS previous_rank,
    100::DOUBLE * (t.sviews - y.sviews) / y.sviews AS percent_change
FROM ranked t
LEFT JOIN ranked y
  ON y.source = t.source AND y.lang = t.lang AND y.page_id = t.page_id AND y.dt = t.dt - 1
