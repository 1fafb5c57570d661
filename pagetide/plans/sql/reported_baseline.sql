-- uses: watchers_at_first_report
SELECT page_id, watchers, visitingwatchers FROM watchers_at_first_report WHERE lang = 'en'
