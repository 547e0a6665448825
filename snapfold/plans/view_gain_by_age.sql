-- Daily view gains of titles by their age since publication.
WITH dates AS (
    SELECT extraction_date, lag(extraction_date) OVER (ORDER BY extraction_date) AS before
    FROM (SELECT DISTINCT extraction_date FROM @snapshot_csv_to_staging WHERE extraction_date IS NOT NULL)
), aged AS (
    SELECT g.title, g.view_gain / (g.extraction_date - d.before)::DOUBLE AS gain,
           g.extraction_date - try_strptime(t.publish_date[:10], '%Y-%m-%d')::DATE AS age_days
    FROM @daily_view_gains g
    JOIN @dedup_snapshot_titles t ON t.title = g.title AND t.extraction_date = g.extraction_date
    JOIN dates d ON d.extraction_date = g.extraction_date
)
SELECT age_days::INTEGER AS age_days, count(*) AS gains, count(DISTINCT title) AS titles, median(gain) AS median_gain
FROM aged WHERE age_days IS NOT NULL GROUP BY age_days
