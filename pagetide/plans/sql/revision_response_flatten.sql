-- uses: page_entries
WITH entries AS (
    SELECT fetched_at, response_id, page_place, page_id,
        unnest(json_extract(page, '$.revisions[*]')) AS revision,
        generate_subscripts(json_extract(page, '$.revisions[*]'), 1) AS place
    FROM page_entries
    WHERE prop = 'revisions' AND lang = 'en'
),
latest AS (
    SELECT TRY_CAST(revision ->> '$.revid' AS BIGINT) AS rev_id, page_id,
        try_strptime(revision ->> '$.timestamp', '%Y-%m-%dT%H:%M:%SZ') AS ts,
        revision ->> '$.sha1' AS sha1
    FROM entries
    WHERE json_type(revision, '$.revid') IN ('BIGINT', 'UBIGINT') AND rev_id IS NOT NULL
      AND strftime(ts, '%Y-%m-%dT%H:%M:%SZ') = (revision ->> '$.timestamp') AND isfinite(ts)
    QUALIFY row_number() OVER (
        PARTITION BY rev_id ORDER BY fetched_at DESC, response_id DESC, page_place DESC, place DESC
    ) = 1
)
SELECT rev_id, page_id, row_number() OVER (PARTITION BY page_id ORDER BY rev_id) AS rev_no, ts, sha1
FROM latest
