-- Each player's games, teams and distinct neighbours.
WITH lines AS (
    SELECT * FROM game_details
    QUALIFY row_number() OVER (PARTITION BY game_id, player_id ORDER BY loaded_at DESC) = 1
)
SELECT a.player_id,
       count(DISTINCT a.game_id) AS game_count,
       count(DISTINCT a.team_id) AS team_count,
       count(DISTINCT if(a.team_abbreviation = b.team_abbreviation, b.player_id, NULL)) AS teammate_count,
       count(DISTINCT if(a.team_abbreviation = b.team_abbreviation, NULL, b.player_id)) AS opponent_count,
       count(DISTINCT b.player_id) AS neighbor_count
FROM lines AS a LEFT JOIN lines AS b ON a.game_id = b.game_id AND a.player_id <> b.player_id
GROUP BY a.player_id
