-- The latest line per game and player, with the first load that held its player, name and team.
SELECT game_id, player_id,
       min(if(loaded_at < TIMESTAMP '2022-01-01', 1, 2)) OVER same_member AS member_load,
       player_name, team_id, team_abbreviation, start_position, pts
FROM game_details
WINDOW same_member AS (PARTITION BY player_id, player_name, team_id, team_abbreviation)
QUALIFY row_number() OVER (PARTITION BY game_id, player_id ORDER BY loaded_at DESC) = 1
