-- Snapshot rows through 2021 with and without the rows loaded from 2023 on.
WITH seasons AS (
    SELECT DISTINCT *, loaded_at >= TIMESTAMP '2023-01-01' AS is_late
    FROM player_seasons
    WHERE season <= 2021
),
spine AS (
    SELECT player_name, unnest(generate_series(min(season) FILTER (is_late), 2021))::INT AS current_season
    FROM seasons
    GROUP BY player_name
),
compared AS (
    SELECT player_name, current_season,
           count(*) FILTER (NOT is_late)::INT AS old_seasons, count(*)::INT AS new_seasons,
           last(pts ORDER BY season) FILTER (NOT is_late) AS old_pts, last(pts ORDER BY season) AS new_pts
    FROM spine JOIN seasons USING (player_name)
    WHERE season <= current_season
    GROUP BY player_name, current_season
)
SELECT player_name, current_season, old_seasons, new_seasons,
       CASE WHEN old_seasons = 0 THEN NULL WHEN old_pts > 20 THEN 'star'
            WHEN old_pts > 15 THEN 'good' WHEN old_pts > 10 THEN 'average' ELSE 'bad' END AS old_class,
       CASE WHEN new_pts > 20 THEN 'star' WHEN new_pts > 15 THEN 'good'
            WHEN new_pts > 10 THEN 'average' ELSE 'bad' END AS new_class
FROM compared
