-- uses: protection_states
SELECT *, pages / (SELECT nullif(count(*), 0) FROM protection_states) AS share
FROM (
    SELECT 'added' AS kind, added AS signature, count(*) AS pages
    FROM protection_states WHERE added IS NOT NULL GROUP BY added
    UNION ALL
    SELECT 'removed', removed, count(*)
    FROM protection_states WHERE removed IS NOT NULL GROUP BY removed
    UNION ALL
    SELECT 'added', 'all', count(added) FROM protection_states
    UNION ALL
    SELECT 'removed', 'all', count(removed) FROM protection_states
    UNION ALL
    SELECT 'unchanged', 'all', count(*) FROM protection_states WHERE coalesce(added, removed) IS NULL
)
