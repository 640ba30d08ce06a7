-- Every player who scored in 2021, with the points per game of 2021 and of 2022.
SELECT player_name, max(pts) FILTER (season = 2021) AS last_pts, max(pts) FILTER (season = 2022) AS actual_pts
FROM player_seasons
GROUP BY player_name
HAVING last_pts IS NOT NULL
