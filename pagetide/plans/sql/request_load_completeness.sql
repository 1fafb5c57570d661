-- uses: referred_requests
SELECT DISTINCT dt, hours_after,
    count(*) OVER (PARTITION BY dt, hours_after) AS requests,
    cume_dist() OVER (PARTITION BY dt ORDER BY hours_after) AS loaded_share
FROM (
    SELECT dt, greatest(ceil((epoch(loaded_at) - epoch(dt + 1)) / 3600), 0)::BIGINT AS hours_after
    FROM referred_requests
)
