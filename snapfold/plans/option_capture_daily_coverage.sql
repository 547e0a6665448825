-- Expected expiries per capture day and how many got a CSV that day.
WITH runs AS (SELECT DISTINCT underlying, modified_at::DATE AS run_date FROM expiry_files), expiries AS (
    SELECT underlying, run_date, n,
           (run_date + ((4 - isodow(run_date) + 7) % 7) * INTERVAL 1 DAY + (n - 1) * INTERVAL 7 DAY)::DATE AS expiry_date
    FROM runs, (SELECT unnest([1, 2, 3]) AS n)
), landed AS (
    SELECT DISTINCT underlying, expiry_label, modified_at::DATE AS run_date
    FROM expiry_files WHERE ends_with(file_name, '.csv')
), marked AS (
    SELECT e.underlying, e.run_date, e.expiry_date, strftime(e.expiry_date, '%d-%b-%Y') AS label,
           l.underlying IS NOT NULL AS covered
    FROM expiries e
    LEFT JOIN landed l ON l.underlying = e.underlying AND l.run_date = e.run_date
                      AND l.expiry_label = strftime(e.expiry_date, '%d-%b-%Y')
)
SELECT underlying, run_date, 3 AS expected, count(*) FILTER (WHERE covered)::INTEGER AS covered,
       coalesce(list(label ORDER BY expiry_date) FILTER (WHERE NOT covered), []) AS missing_labels
FROM marked
GROUP BY underlying, run_date
