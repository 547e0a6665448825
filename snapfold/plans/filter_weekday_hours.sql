-- Polls and option captures inside their weekday schedules.
SELECT 'quote' AS kind, page_id::VARCHAR AS id, fetched_at AS at FROM quote_pages
WHERE isodow(fetched_at) <= 5 AND hour(fetched_at) BETWEEN 9 AND 15
UNION ALL
SELECT 'option', path, modified_at FROM expiry_files
WHERE file_name IS NOT NULL AND isodow(modified_at) <= 5 AND hour(modified_at) BETWEEN 9 AND 16
