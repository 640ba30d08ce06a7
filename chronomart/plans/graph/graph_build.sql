-- The number of vertices and edges of each type.
WITH lines AS (
    SELECT * FROM game_details
    QUALIFY row_number() OVER (PARTITION BY game_id, player_id ORDER BY loaded_at DESC) = 1
),
pairs AS (
    SELECT a.player_id::VARCHAR AS subject_identifier, b.player_id::VARCHAR AS object_identifier,
           if(a.team_abbreviation = b.team_abbreviation, 'shares_team', 'plays_against') AS edge_type,
           count(*) AS num_games, sum(a.pts) AS subject_points, sum(b.pts) AS object_points
    FROM lines AS a JOIN lines AS b USING (game_id)
    WHERE (a.player_name IS NOT NULL, coalesce(a.player_name, ''), a.player_id)
        > (b.player_name IS NOT NULL, coalesce(b.player_name, ''), b.player_id)
    GROUP BY ALL
),
elements AS (
    SELECT 'vertex' AS element, 'game' AS type FROM games
    UNION ALL SELECT 'vertex', 'player' FROM game_details GROUP BY player_id
    UNION ALL SELECT 'vertex', 'team' FROM teams GROUP BY team_id
    UNION ALL SELECT 'edge', 'plays_in' FROM lines
    UNION ALL SELECT 'edge', edge_type FROM pairs
)
SELECT element, type, count(*) AS row_count FROM elements GROUP BY ALL
