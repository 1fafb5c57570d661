-- uses: parsed_requests
SELECT dt,
    CASE WHEN is_pageview IS NOT TRUE THEN 'not_pageview'
         WHEN normalized_host.project_class IS DISTINCT FROM 'encyclopedia' OR lang IS NULL
              THEN 'other_project'
         WHEN namespace_id IS DISTINCT FROM 0 THEN 'other_namespace'
         WHEN agent_type IS DISTINCT FROM 'user' THEN 'not_user'
         WHEN referer_class IS DISTINCT FROM 'external' THEN 'not_external'
         WHEN NOT screened THEN 'no_pattern'
         WHEN host IS NULL THEN 'no_host'
         WHEN source IS NULL THEN 'no_source'
         ELSE 'referred' END AS outcome,
    count(*) AS requests,
    count(*) / sum(count(*)) OVER (PARTITION BY dt) AS share
FROM parsed_requests
GROUP BY dt, outcome
