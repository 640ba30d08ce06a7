-- Each player-to-player edge beside its subject's games per point.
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
careers AS (
    SELECT player_id::VARCHAR AS subject_identifier, max(player_name) AS player_name,
           count(*) / if(sum(pts) = 0, 1, sum(pts)) AS games_per_point
    FROM game_details
    GROUP BY player_id
)
SELECT subject_identifier, object_identifier, edge_type, player_name, games_per_point,
       subject_points, num_games
FROM pairs JOIN careers USING (subject_identifier)
