-- The cumulative players snapshots of 1996 to 2022, with fixed attributes.
WITH seasons AS (
    SELECT DISTINCT * FROM player_seasons
),
careers AS (
    SELECT player_name, max(COLUMNS('^(height|college|country|draft_.*)$')),
           list({season: season, gp: gp, pts: pts, reb: reb, ast: ast} ORDER BY season) AS career
    FROM seasons
    GROUP BY player_name
),
snapshots AS (
    SELECT careers.* EXCLUDE (career), year::INT AS current_season,
           [s FOR s IN career IF s.season BETWEEN 1996 AND year] AS season_stats
    FROM careers, generate_series(greatest(career[1].season, 1996), 2022) AS years(year)
)
SELECT * EXCLUDE (current_season),
       CASE WHEN season_stats[-1].pts > 20 THEN 'star' WHEN season_stats[-1].pts > 15 THEN 'good'
            WHEN season_stats[-1].pts > 10 THEN 'average' ELSE 'bad' END AS scoring_class,
       current_season - season_stats[-1].season AS years_since_last_season,
       current_season,
       years_since_last_season = 0 AS is_active
FROM snapshots
