-- Every run of the cumulative history: live rows plus one tombstone after each broken run.
WITH staging AS (SELECT * FROM @snapshot_csv_to_staging), dd AS (SELECT * FROM @dedup_snapshot_titles), dates AS (
    SELECT extraction_date,
           row_number() OVER (ORDER BY extraction_date) AS seq,
           lead(extraction_date) OVER (ORDER BY extraction_date) AS next_date,
           count(*) OVER () AS n
    FROM (SELECT DISTINCT extraction_date FROM staging WHERE extraction_date IS NOT NULL)
), rows AS (
    SELECT dd.title, dd.extraction_date, dates.seq, dates.next_date, dates.n,
           try_strptime(substr(dd.publish_date, 1, 10), '%Y-%m-%d')::DATE AS publish_day,
           round_even(dd.duration_in_seconds, 0)::BIGINT AS duration_whole,
           dd.view_count, dd.like_count,
           CASE WHEN dd.title IS NULL THEN dates.seq
                ELSE dates.seq - row_number() OVER (PARTITION BY dd.title ORDER BY dates.seq) END AS island
    FROM dd JOIN dates USING (extraction_date)
), hist AS (
    SELECT title, extraction_date, seq, next_date, n,
           CASE WHEN starts_with(title, 'Late Lantern Show') THEN trim(split_part(title, '-', 2))
                WHEN starts_with(title, 'LLS Fight Night') THEN trim(split_part(title, 'with', 2))
                ELSE '-' END AS guest_name,
           coalesce(lower(title) LIKE 'late lantern show #%' OR lower(title) LIKE 'late lantern shows #%'
                    OR contains(title, '#857'), false) AS main_episode,
           coalesce(starts_with(title, 'LLS Fight Night') OR contains(title, 'Ringside Companion'), false) AS mma_episode,
           coalesce(contains(title, 'LLS Toon'), false) AS toon_episode,
           first_value(publish_day IGNORE NULLS) OVER run AS publish_date,
           first_value(duration_whole IGNORE NULLS) OVER run AS duration_in_seconds,
           list({'extraction_date': extraction_date, 'view_count': view_count, 'like_count': like_count}) OVER run AS video_stats,
           max(seq) OVER (PARTITION BY title, island) AS island_end
    FROM rows
    WINDOW run AS (PARTITION BY title, island ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
), history AS (
    SELECT extraction_date AS run_date, title, guest_name, publish_date, duration_in_seconds,
           main_episode, mma_episode, toon_episode, extraction_date, video_stats
    FROM hist
    UNION ALL
    SELECT next_date AS run_date, title, guest_name, publish_date, duration_in_seconds,
           main_episode, mma_episode, toon_episode, NULL::DATE AS extraction_date,
           list_append(video_stats, {'extraction_date': NULL::DATE, 'view_count': NULL::BIGINT, 'like_count': NULL::BIGINT})
    FROM hist
    WHERE seq = island_end AND island_end < n
)
SELECT * FROM history
