-- The next three Thursdays on or after each capture date.
SELECT run_date, n::INTEGER AS n,
       (run_date + ((4 - isodow(run_date) + 7) % 7) * INTERVAL 1 DAY + (n - 1) * INTERVAL 7 DAY)::DATE AS expiry_date
FROM (SELECT DISTINCT modified_at::DATE AS run_date FROM expiry_files), (SELECT unnest([1, 2, 3]) AS n)
