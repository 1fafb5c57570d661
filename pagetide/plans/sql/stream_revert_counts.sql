-- uses: daily_edits
SELECT * FROM daily_edits
