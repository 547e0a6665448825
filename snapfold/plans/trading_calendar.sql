-- Every day of the polled span with its trading status and session bounds.
WITH days AS (
    SELECT unnest(generate_series(min(fetched_at::DATE), max(fetched_at::DATE), INTERVAL 1 DAY))::DATE AS day
    FROM quote_pages
), h AS (SELECT DISTINCT holiday_date FROM market_holidays)
SELECT day,
       isodow(day) <= 5 AND h.holiday_date IS NULL AS is_trading,
       h.holiday_date IS NOT NULL AS holiday,
       CASE WHEN isodow(day) <= 5 AND h.holiday_date IS NULL THEN day + INTERVAL '09:15:00' END AS session_open,
       CASE WHEN isodow(day) <= 5 AND h.holiday_date IS NULL THEN day + INTERVAL '15:30:00' END AS session_close
FROM days LEFT JOIN h ON h.holiday_date = days.day
