-- uses: reported_cohort AS study_cohort, reported_baseline AS watcher_baseline, page_outcomes
SELECT * FROM page_outcomes
