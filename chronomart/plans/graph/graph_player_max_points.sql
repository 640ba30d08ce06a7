-- The most points in one game per player name.
WITH lines AS (
    SELECT * FROM game_details
    QUALIFY row_number() OVER (PARTITION BY game_id, player_id ORDER BY loaded_at DESC) = 1
),
names AS (
    SELECT player_id, max(player_name) AS player_name FROM game_details GROUP BY player_id
)
SELECT names.player_name, trunc(max(pts))::INT AS player_points
FROM lines JOIN names USING (player_id)
WHERE pts IS NOT NULL
GROUP BY ALL
