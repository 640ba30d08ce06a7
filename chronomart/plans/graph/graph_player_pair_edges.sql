-- One edge per two players who met, as teammates and as opponents.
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
)
SELECT subject_identifier, 'player' AS subject_type, object_identifier, 'player' AS object_type, edge_type,
       to_json(struct_pack(num_games, subject_points, object_points)) AS properties,
       num_games, subject_points, object_points
FROM pairs
