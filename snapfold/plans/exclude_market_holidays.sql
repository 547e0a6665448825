-- Polls whose date is not an exchange holiday.
SELECT page_id, fetched_at::DATE AS trade_date FROM quote_pages
WHERE fetched_at::DATE NOT IN (SELECT holiday_date FROM market_holidays WHERE holiday_date IS NOT NULL)
