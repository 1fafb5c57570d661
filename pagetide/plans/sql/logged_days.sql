SELECT DISTINCT make_date(year, month, day) AS dt FROM request_log
