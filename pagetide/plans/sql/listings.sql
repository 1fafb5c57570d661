-- uses: stored_views
SELECT * FROM stored_views WHERE sviews > 500 AND page_id IS NOT NULL
