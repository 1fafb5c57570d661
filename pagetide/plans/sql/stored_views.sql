SELECT make_date(year, month, day) AS dt, source, lang, page_id,
    sviews_desktop + sviews_mobile AS sviews, total_views
FROM referral_history
