-- uses: cohort_pages, daily_edits
SELECT day_offset, count(page_id) AS pages_edited,
    coalesce(sum(e.edits), 0)::BIGINT AS edits,
    coalesce(sum(e.reverts), 0)::BIGINT AS reverts,
    coalesce(sum(e.edits), 0) / (SELECT nullif(count(*), 0) FROM cohort_pages) AS mean_edits
FROM (SELECT unnest(range(-14, 14))::INT AS day_offset)
LEFT JOIN (SELECT * FROM daily_edits JOIN cohort_pages USING (page_id)) e
  ON dt - first_date = day_offset
GROUP BY day_offset
