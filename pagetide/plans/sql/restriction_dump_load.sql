WITH tokenised AS (
    SELECT snapshot_date, line_no,
        regexp_extract_all(line[40:], '(?s)''(?:[^''\\]|\\.)*''|-?[0-9]+|NULL|.') AS tokens
    FROM restriction_dump
    WHERE starts_with(line, 'INSERT INTO `page_restrictions` VALUES ')
),
shaped AS (
    SELECT *,
        array_to_string([
            CASE WHEN t LIKE '''%''' THEN 'T'
                 WHEN t = 'NULL' THEN 'N'
                 WHEN t IN ('(', ')', ',', ';') THEN t
                 WHEN regexp_matches(t, '[0-9]') AND TRY_CAST(t AS BIGINT) IS NOT NULL THEN 'I'
                 ELSE '?' END
            FOR t IN tokens
        ], '') AS shape,
        [
            CASE WHEN t LIKE '''%''' THEN regexp_replace(t[2:-2], '(?s)\\(.)', '\1', 'g')
                 WHEN t != 'NULL' THEN t END
            FOR t IN tokens IF t NOT IN ('(', ')', ',', ';')
        ] AS fields
    FROM tokenised
),
tuples AS (
    SELECT snapshot_date, line_no, ((place - 1) // 7 + 1)::INT AS tuple_no,
        list(field ORDER BY place) AS f
    FROM (
        SELECT snapshot_date, line_no,
            unnest(fields) AS field, generate_subscripts(fields, 1) AS place
        FROM shaped
        WHERE regexp_full_match(',' || shape, '(,\(I,T,T,I,[IN],[TN],I\))+;')
    )
    GROUP BY ALL
)
SELECT snapshot_date, line_no, tuple_no, f[1]::BIGINT AS pr_page, f[2] AS pr_type,
    f[3] AS pr_level, f[4]::BIGINT AS pr_cascade, f[5]::BIGINT AS pr_user, f[6] AS pr_expiry,
    f[7]::BIGINT AS pr_id,
    CASE WHEN regexp_full_match(f[6], '[0-9]{14}')
         THEN try_strptime(f[6], '%Y%m%d%H%M%S') END AS expires_at
FROM tuples
