-- Players per season and pair of consecutive states.
WITH seasons AS (
    SELECT DISTINCT * FROM player_seasons
),
spine AS (
    SELECT player_name, unnest(generate_series(min(season), 2022))::INT AS current_season
    FROM seasons
    GROUP BY player_name
),
states AS (
    SELECT spine.player_name, current_season AS season,
           CASE WHEN seasons.season IS NULL THEN 'inactive' WHEN pts > 20 THEN 'star'
                WHEN pts > 15 THEN 'good' WHEN pts > 10 THEN 'average' ELSE 'bad' END AS state
    FROM spine
    LEFT JOIN seasons ON spine.player_name = seasons.player_name AND seasons.season = current_season
)
SELECT now.season, coalesce(earlier.state, 'new') AS from_state, now.state AS to_state,
       count(*) AS player_count
FROM states AS now
LEFT JOIN states AS earlier ON earlier.player_name = now.player_name AND earlier.season = now.season - 1
GROUP BY ALL
