-- Tick lines with a valid time and a finite value.
WITH clean AS (
    SELECT store, file_name, line_no,
           CASE WHEN regexp_full_match(datetime, '\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}')
                THEN try_strptime(datetime, '%Y-%m-%d %H:%M:%S') END AS datetime,
           CASE WHEN regexp_full_match(value, '\s*[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?\s*')
                 AND isfinite(try_cast(value AS DOUBLE))
                THEN try_cast(value AS DOUBLE) END AS value
    FROM tick_lines
)
SELECT store, file_name, line_no, datetime, value FROM clean WHERE datetime IS NOT NULL AND value IS NOT NULL
