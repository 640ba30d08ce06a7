-- All player-to-player edges, compared with those of the lines loaded before 2022.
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
early_lines AS (
    SELECT * FROM game_details
    WHERE loaded_at < TIMESTAMP '2022-01-01'
    QUALIFY row_number() OVER (PARTITION BY game_id, player_id ORDER BY loaded_at DESC) = 1
),
early AS (
    SELECT a.player_id::VARCHAR AS subject_identifier, b.player_id::VARCHAR AS object_identifier,
           if(a.team_abbreviation = b.team_abbreviation, 'shares_team', 'plays_against') AS edge_type,
           count(*) AS num_games, sum(a.pts) AS subject_points, sum(b.pts) AS object_points
    FROM early_lines AS a JOIN early_lines AS b USING (game_id)
    WHERE (a.player_name IS NOT NULL, coalesce(a.player_name, ''), a.player_id)
        > (b.player_name IS NOT NULL, coalesce(b.player_name, ''), b.player_id)
    GROUP BY ALL
)
SELECT pairs.*,
       CASE WHEN early.num_games IS NULL THEN 'inserted'
            WHEN early.num_games = pairs.num_games
                 AND early.subject_points IS NOT DISTINCT FROM pairs.subject_points
                 AND early.object_points IS NOT DISTINCT FROM pairs.object_points THEN 'kept'
            ELSE 'updated' END AS merge_action
FROM pairs LEFT JOIN early USING (subject_identifier, object_identifier, edge_type)
