-- Each player's totals over the last loaded lines.
WITH lines AS (
    SELECT * FROM game_details
    QUALIFY row_number() OVER (PARTITION BY game_id, player_id ORDER BY loaded_at DESC) = 1
)
SELECT player_id, max(player_name) AS player_name, count(*) AS number_of_games,
       sum(pts) AS total_points, max(pts) AS max_points
FROM lines
GROUP BY player_id
