-- Box-score points by the class of the player's latest earlier season.
WITH lines AS (
    SELECT * FROM game_details
    QUALIFY row_number() OVER (PARTITION BY game_id, player_id ORDER BY loaded_at DESC) = 1
)
SELECT games.season,
       CASE WHEN earlier.season IS NULL THEN 'unrated' WHEN earlier.pts > 20 THEN 'star'
            WHEN earlier.pts > 15 THEN 'good' WHEN earlier.pts > 10 THEN 'average'
            ELSE 'bad' END AS scoring_class,
       count(*) AS line_count, count(DISTINCT player_id) AS player_count,
       sum(lines.pts) AS total_points, avg(lines.pts) AS mean_points
FROM lines
JOIN games USING (game_id)
ASOF LEFT JOIN player_seasons AS earlier
  ON earlier.player_name = lines.player_name AND games.season > earlier.season
WHERE games.season IS NOT NULL
GROUP BY ALL
