-- uses: timely_requests
WITH marked AS (
    SELECT *, ts > lag(ts) OVER series + INTERVAL 30 MINUTE AS begins
    FROM timely_requests
    WHERE page_id IS NOT NULL
    WINDOW series AS (PARTITION BY source, lang, page_id ORDER BY ts)
),
numbered AS (
    SELECT *, count(*) FILTER (begins) OVER (PARTITION BY source, lang, page_id ORDER BY ts) AS burst
    FROM marked
)
SELECT source, lang, page_id, min(ts) AS started_at, max(ts) AS ended_at, count(*) AS requests
FROM numbered
GROUP BY source, lang, page_id, burst
HAVING count(*) > 100
