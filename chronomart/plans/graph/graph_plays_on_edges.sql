-- One edge per player and team.
WITH lines AS (
    SELECT * FROM game_details
    QUALIFY row_number() OVER (PARTITION BY game_id, player_id ORDER BY loaded_at DESC) = 1
),
spells AS (
    SELECT player_id, team_id, count(*) AS num_games, sum(pts) AS total_points
    FROM lines
    WHERE team_id IS NOT NULL
    GROUP BY ALL
)
SELECT player_id::VARCHAR AS subject_identifier, 'player' AS subject_type,
       team_id::VARCHAR AS object_identifier, 'team' AS object_type, 'plays_on' AS edge_type,
       to_json(struct_pack(num_games, total_points)) AS properties,
       num_games, total_points
FROM spells
