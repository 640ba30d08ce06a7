-- The ten highest ratios of latest to first points per game, as of 2001.
WITH ends AS (
    SELECT player_name,
           first(pts ORDER BY season) AS first_season_point,
           last(pts ORDER BY season) AS last_season_point,
           last_season_point::DOUBLE / if(first_season_point = 0, 1, first_season_point)::DOUBLE
               AS improvement_percent
    FROM player_seasons
    WHERE season <= 2001
    GROUP BY player_name
)
SELECT row_number() OVER (ORDER BY improvement_percent DESC NULLS FIRST, player_name)::INT AS position, *
FROM ends
QUALIFY position <= 10
