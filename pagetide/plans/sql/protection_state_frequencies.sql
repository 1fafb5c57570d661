-- uses: protection_states
SELECT phase, state, count(*) AS pages, count(*) / (SELECT count(*) FROM protection_states) AS share
FROM (
    SELECT 'before' AS phase, coalesce(state_before, 'none') AS state FROM protection_states
    UNION ALL
    SELECT 'after', coalesce(state_after, 'none') FROM protection_states
)
GROUP BY phase, state
