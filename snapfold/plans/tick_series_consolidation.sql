-- One row per instrument, time and value, with its copies and the places it occurs in.
WITH rows AS (
    SELECT regexp_extract(file_name, '^[^_]*_(.*)_[^_]*$', 1, 's') AS symbol, datetime, value, store AS place
    FROM @clean_tick_rows
    WHERE len(file_name) - len(replace(file_name, '_', '')) >= 2
    UNION ALL
    SELECT symbol, datetime, value, 'pages' FROM @quote_pages_to_ticks
), merged AS (
    SELECT symbol, datetime, value, count(*) AS copies,
        bool_or(place = 'archive') AS in_archive, bool_or(place = 'local') AS in_local, bool_or(place = 'pages') AS in_pages
    FROM rows WHERE value <> 0 GROUP BY ALL
)
SELECT *, count(*) OVER (PARTITION BY symbol, datetime) > 1 AS conflict FROM merged
