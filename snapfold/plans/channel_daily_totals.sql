-- Channel totals per snapshot date over deduplicated rows.
WITH dd AS (SELECT * FROM @dedup_snapshot_titles)
SELECT extraction_date,
       count(*) AS titles,
       sum(view_count) AS views,
       sum(like_count) AS likes,
       count(*) FILTER (WHERE lower(title) LIKE 'late lantern show #%' OR lower(title) LIKE 'late lantern shows #%' OR contains(title, '#857')) AS main_titles,
       count(*) FILTER (WHERE starts_with(title, 'LLS Fight Night') OR contains(title, 'Ringside Companion')) AS mma_titles,
       count(*) FILTER (WHERE contains(title, 'LLS Toon')) AS toon_titles
FROM dd
GROUP BY extraction_date
