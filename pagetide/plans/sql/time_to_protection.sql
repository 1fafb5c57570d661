-- uses: cohort_pages, replayed_levels, level_settings, readable_changes
WITH events AS (
    SELECT first_date, (
        SELECT min(changed_at::DATE) FROM level_settings s
        WHERE in_study AND s.page_id = c.page_id AND pr_type = 'edit' AND pr_level != ''
          AND changed_at::DATE > first_date
    ) AS event_date
    FROM cohort_pages c
    WHERE page_id NOT IN (
        SELECT page_id FROM replayed_levels WHERE pr_type = 'edit' AND level_before != ''
    )
),
log_end AS (SELECT max(changed_at)::DATE AS last_date FROM readable_changes WHERE in_study),
counted AS (
    SELECT (coalesce(event_date, last_date) - first_date)::INT AS days,
        (sum(count(*)) OVER (ORDER BY days DESC))::BIGINT AS at_risk,
        count(event_date) AS protected,
        count(*) - count(event_date) AS censored
    FROM events, log_end
    WHERE days >= 1
    GROUP BY days
)
SELECT *, product(1 - protected / at_risk) OVER (ORDER BY days) AS open_share FROM counted
