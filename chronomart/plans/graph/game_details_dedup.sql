-- The last loaded line per game and player, with its number of source rows.
SELECT *, count(*) OVER (PARTITION BY game_id, player_id) AS source_rows
FROM game_details
QUALIFY row_number() OVER (PARTITION BY game_id, player_id ORDER BY loaded_at DESC) = 1
