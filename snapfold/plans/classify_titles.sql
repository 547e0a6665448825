-- Guest name and episode flags of every distinct title.
SELECT title,
       CASE WHEN starts_with(title, 'Late Lantern Show') THEN trim(split_part(title, '-', 2))
            WHEN starts_with(title, 'LLS Fight Night') THEN trim(split_part(title, 'with', 2))
            ELSE '-' END AS guest_name,
       coalesce(lower(title) LIKE 'late lantern show #%' OR lower(title) LIKE 'late lantern shows #%'
                OR contains(title, '#857'), false) AS main_episode,
       coalesce(starts_with(title, 'LLS Fight Night') OR contains(title, 'Ringside Companion'), false) AS mma_episode,
       coalesce(contains(title, 'LLS Toon'), false) AS toon_episode
FROM (SELECT DISTINCT title FROM video_snapshots)
