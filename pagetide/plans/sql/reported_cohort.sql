-- uses: cohort_first_appearance
SELECT page_id, strftime(first_date, '%Y_%m_%d') AS first_date
FROM cohort_first_appearance WHERE lang = 'en'
