SELECT *, row_number() OVER (PARTITION BY page_id ORDER BY rev_id) AS place
FROM (SELECT DISTINCT rev_id, page_id, make_timestamp(epoch_us(ts)) AS ts, sha1 FROM page_revisions)
