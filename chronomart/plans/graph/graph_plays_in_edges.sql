-- One edge per player and game.
WITH lines AS (
    SELECT * FROM game_details
    QUALIFY row_number() OVER (PARTITION BY game_id, player_id ORDER BY loaded_at DESC) = 1
)
SELECT player_id::VARCHAR AS subject_identifier, 'player' AS subject_type,
       game_id::VARCHAR AS object_identifier, 'game' AS object_type, 'plays_in' AS edge_type,
       to_json(struct_pack(start_position, pts, team_id, team_abbreviation)) AS properties,
       start_position, pts, team_id, team_abbreviation
FROM lines
