-- uses: daily_referral_extract, logged_days
SELECT * FROM daily_referral_extract WHERE lang = 'en'
UNION ALL BY NAME
SELECT * FROM referral_history
WHERE (make_date(year, month, day)
    BETWEEN (SELECT min(dt) - 1 FROM logged_days) AND (SELECT max(dt) FROM logged_days)) IS NOT TRUE
