-- Polls fetched 09:15:00 to 15:30:00 inclusive.
SELECT page_id, fetched_at FROM quote_pages
WHERE fetched_at >= fetched_at::DATE + INTERVAL '09:15:00' AND fetched_at <= fetched_at::DATE + INTERVAL '15:30:00'
