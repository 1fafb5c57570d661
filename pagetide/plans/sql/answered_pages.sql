WITH answers AS (
    SELECT *, CASE WHEN json_valid(body) THEN body::JSON END AS answer FROM api_responses
)
SELECT response_id, lang, prop, fetched_at,
    answer ->> '$.continue.rvcontinue' AS continuation,
    unnest(json_extract(answer, '$.query.pages[*]')) AS page,
    generate_subscripts(json_extract(answer, '$.query.pages[*]'), 1) AS page_place
FROM answers
