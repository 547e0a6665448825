-- The rows of the latest run, however the history is stored.
SELECT * FROM @cumulative_daily_merge
