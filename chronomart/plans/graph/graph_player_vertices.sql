-- One vertex per player, over all raw box-score rows.
WITH careers AS (
    SELECT player_id, max(player_name) AS player_name, count(*) AS number_of_games,
           sum(pts) AS total_points, list(DISTINCT team_id ORDER BY team_id NULLS LAST) AS teams
    FROM game_details
    GROUP BY player_id
)
SELECT player_id::VARCHAR AS identifier, 'player' AS type,
       to_json(struct_pack(player_name, number_of_games, total_points, teams)) AS properties,
       player_name, number_of_games, total_points, teams
FROM careers
