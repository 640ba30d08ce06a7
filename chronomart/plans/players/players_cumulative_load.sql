-- The cumulative players snapshot of 2001.
WITH seasons AS (
    SELECT DISTINCT * FROM player_seasons
),
snapshots AS (
    SELECT player_name,
           arg_max(height, season) FILTER (height IS NOT NULL) AS height,
           arg_max(college, season) FILTER (college IS NOT NULL) AS college,
           arg_max(country, season) FILTER (country IS NOT NULL) AS country,
           arg_max(draft_year, season) FILTER (draft_year IS NOT NULL) AS draft_year,
           arg_max(draft_round, season) FILTER (draft_round IS NOT NULL) AS draft_round,
           arg_max(draft_number, season) FILTER (draft_number IS NOT NULL) AS draft_number,
           list({season: season, gp: gp, pts: pts, reb: reb, ast: ast} ORDER BY season) AS season_stats,
           last(pts ORDER BY season) AS last_pts, max(season) AS last_season, 2001 AS current_season
    FROM seasons
    WHERE season <= 2001
    GROUP BY player_name
)
SELECT * EXCLUDE (last_pts, last_season, current_season),
       CASE WHEN last_pts > 20 THEN 'star' WHEN last_pts > 15 THEN 'good'
            WHEN last_pts > 10 THEN 'average' ELSE 'bad' END AS scoring_class,
       current_season - last_season AS years_since_last_season,
       current_season
FROM snapshots
