-- Each player's three most frequent teammates and opponents.
WITH lines AS (
    SELECT * FROM game_details
    QUALIFY row_number() OVER (PARTITION BY game_id, player_id ORDER BY loaded_at DESC) = 1
),
neighbors AS (
    SELECT a.player_id, b.player_id AS neighbor_id,
           if(a.team_abbreviation = b.team_abbreviation, 'shares_team', 'plays_against') AS edge_type,
           count(*) AS num_games, sum(a.pts) AS player_points, sum(b.pts) AS neighbor_points
    FROM lines AS a JOIN lines AS b ON a.game_id = b.game_id AND a.player_id <> b.player_id
    GROUP BY ALL
)
SELECT player_id, edge_type, row_number() OVER by_games::INT AS position,
       neighbor_id, num_games, player_points, neighbor_points
FROM neighbors
WINDOW by_games AS (PARTITION BY player_id, edge_type ORDER BY num_games DESC, neighbor_id)
QUALIFY position <= 3
