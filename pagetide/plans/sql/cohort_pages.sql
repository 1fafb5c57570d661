SELECT page_id, day::DATE AS first_date
FROM (SELECT *, try_strptime(first_date, '%Y_%m_%d') AS day FROM study_cohort) raw
WHERE regexp_full_match(raw.first_date, '[0-9]{4}_[0-9]{2}_[0-9]{2}') AND day IS NOT NULL
