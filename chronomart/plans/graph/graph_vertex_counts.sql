-- The number of vertices of each type.
WITH vertices AS (
    SELECT 'game' AS type, game_id FROM games
    UNION SELECT 'player', player_id FROM game_details
    UNION SELECT 'team', team_id FROM teams
)
SELECT type, count(*) AS row_count FROM vertices GROUP BY type
