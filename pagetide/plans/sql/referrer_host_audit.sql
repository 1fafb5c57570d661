-- uses: parsed_requests
SELECT coalesce(r.host, '') AS host, source,
    count(*) AS requests,
    count(*) FILTER (NOT screened) AS screened_out,
    coalesce(
        rule.match_kind = 'suffix' AND r.host != rule.pattern
            AND NOT ends_with(r.host, '.' || rule.pattern),
        false
    ) AS lookalike
FROM parsed_requests r
WHERE eligible AND (screened OR source IS NOT NULL)
GROUP BY ALL
