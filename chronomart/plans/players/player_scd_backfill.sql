-- Runs of equal scoring class and activity per player, through 2021.
WITH seasons AS (
    SELECT DISTINCT * FROM player_seasons
),
spine AS (
    SELECT player_name, unnest(generate_series(greatest(min(season), 1996), 2021))::INT AS current_season
    FROM seasons
    GROUP BY player_name
),
states AS (
    SELECT spine.player_name, current_season, season = current_season AS is_active,
           CASE WHEN pts > 20 THEN 'star' WHEN pts > 15 THEN 'good'
                WHEN pts > 10 THEN 'average' ELSE 'bad' END AS scoring_class
    FROM spine ASOF LEFT JOIN (FROM seasons WHERE season >= 1996) AS played
      ON spine.player_name = played.player_name AND current_season >= season
),
runs AS (
    SELECT *, current_season - row_number() OVER same_state AS run
    FROM states
    WINDOW same_state AS (PARTITION BY player_name, scoring_class, is_active ORDER BY current_season)
)
SELECT player_name, scoring_class, is_active, min(current_season) AS start_season,
       max(current_season) AS end_season, 2021 AS current_season
FROM runs
GROUP BY player_name, scoring_class, is_active, run
