WITH located AS (
    SELECT *,
        make_date(year, month, day) AS dt,
        normalized_host.project AS lang,
        regexp_extract(referer, '^[A-Za-z][A-Za-z0-9+.-]*://([^/?#]*)', 1) AS authority,
        regexp_replace(regexp_replace(authority, '^.*@', ''), ':[0-9]*$', '') AS bare,
        CASE WHEN regexp_full_match(bare, '[A-Za-z0-9.-]+')
              AND NOT regexp_matches(referer, '[\s\v\x85\pZ]') THEN bare END AS host
    FROM request_log
),
deciding AS (
    SELECT host, arg_min(platform_rules, rule_no) AS rule
    FROM (SELECT DISTINCT host FROM located)
    JOIN platform_rules
      ON (match_kind = 'suffix' AND ends_with(host, pattern))
      OR (match_kind = 'exact' AND host = pattern)
    GROUP BY host
)
SELECT located.*, rule, rule.source AS source,
    EXISTS (
        SELECT 1 FROM platform_rules WHERE match_kind = 'contains' AND contains(referer, pattern)
    ) AS screened,
    is_pageview AND normalized_host.project_class = 'encyclopedia' AND lang IS NOT NULL
        AND namespace_id = 0 AND agent_type = 'user' AND referer_class = 'external' AS eligible,
    coalesce(access_method IN ('desktop', 'mobile web'), false) AS is_view
FROM located LEFT JOIN deciding USING (host)
