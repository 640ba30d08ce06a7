-- One row per player and season of 1996 to 2022, from the first appearance on.
WITH players AS (
    SELECT player_name, min(season) AS first_season, list(season) AS seasons
    FROM player_seasons
    GROUP BY player_name
)
SELECT player_name, year::INT AS season, first_season, list_contains(seasons, year) AS played
FROM players, generate_series(greatest(first_season, 1996), 2022) AS years(year)
