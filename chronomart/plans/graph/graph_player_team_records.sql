-- Each player's games, wins and mean points with every team.
WITH lines AS (
    SELECT * FROM game_details QUALIFY row_number() OVER (PARTITION BY game_id, player_id ORDER BY loaded_at DESC) = 1
),
results AS (
    SELECT player_id, team_id, pts, games.game_id IS NOT NULL AS is_known,
           team_id IS NOT DISTINCT FROM if(home_team_wins = 1, home_team_id, visitor_team_id) AS won
    FROM lines LEFT JOIN games ON games.game_id = lines.game_id
    WHERE team_id IS NOT NULL
)
SELECT player_id, team_id,
       (SELECT max(player_name) FROM game_details AS d WHERE d.player_id = results.player_id) AS player_name,
       (SELECT max(nickname) FROM teams WHERE teams.team_id = results.team_id) AS nickname,
       count(*) AS game_count, count(*) FILTER (is_known) AS known_games, count(*) FILTER (won) AS wins,
       wins / nullif(known_games, 0) AS win_rate,
       avg(pts::DOUBLE) FILTER (won) AS mean_points_won,
       avg(pts::DOUBLE) FILTER (is_known AND NOT won) AS mean_points_other
FROM results
GROUP BY player_id, team_id
