-- Label, landing folder and request address of every expected expiry.
WITH runs AS (SELECT DISTINCT underlying, modified_at::DATE AS run_date FROM expiry_files), expiries AS (
    SELECT underlying, run_date, n,
           (run_date + ((4 - isodow(run_date) + 7) % 7) * INTERVAL 1 DAY + (n - 1) * INTERVAL 7 DAY)::DATE AS expiry_date
    FROM runs, (SELECT unnest([1, 2, 3]) AS n)
)
SELECT DISTINCT underlying, expiry_date,
       strftime(expiry_date, '%d-%b-%Y') AS expiry_label,
       '/landing/option_chain/' || underlying || '/' || strftime(expiry_date, '%d-%b-%Y') AS landing_dir,
       'https://chain.example.test/option-chain/' || underlying || '/?expiry=' || strftime(expiry_date, '%d-%b-%Y') AS request_url
FROM expiries
