-- Whether a CSV landed for each expected expiry, with the smallest file name.
WITH runs AS (SELECT DISTINCT underlying, modified_at::DATE AS run_date FROM expiry_files), expiries AS (
    SELECT underlying, run_date, n,
           (run_date + ((4 - isodow(run_date) + 7) % 7) * INTERVAL 1 DAY + (n - 1) * INTERVAL 7 DAY)::DATE AS expiry_date
    FROM runs, (SELECT unnest([1, 2, 3]) AS n)
), plan AS (
    SELECT DISTINCT underlying, strftime(expiry_date, '%d-%b-%Y') AS expiry_label FROM expiries
), csvs AS (
    SELECT underlying, expiry_label, count(*) AS n, min(file_name) AS first_file
    FROM expiry_files WHERE ends_with(file_name, '.csv') GROUP BY ALL
)
SELECT plan.underlying, plan.expiry_label, coalesce(csvs.n, 0) > 0 AS landed,
       coalesce(csvs.n, 0) AS csv_files, csvs.first_file
FROM plan LEFT JOIN csvs USING (underlying, expiry_label)
