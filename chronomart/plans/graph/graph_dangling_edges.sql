-- Edges to games and teams that are not known.
WITH lines AS (
    SELECT * FROM game_details
    QUALIFY row_number() OVER (PARTITION BY game_id, player_id ORDER BY loaded_at DESC) = 1
)
SELECT player_id::VARCHAR AS subject_identifier, game_id::VARCHAR AS object_identifier,
       'game' AS object_type, 'plays_in' AS edge_type
FROM lines ANTI JOIN games USING (game_id)
UNION
SELECT player_id::VARCHAR, team_id::VARCHAR, 'team', 'plays_on'
FROM lines ANTI JOIN teams USING (team_id)
WHERE team_id IS NOT NULL
