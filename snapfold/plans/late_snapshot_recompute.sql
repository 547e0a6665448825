-- Every run of the cumulative history: live rows plus one tombstone after each broken run.
SELECT * FROM @cumulative_backfill
