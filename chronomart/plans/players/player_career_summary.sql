-- Totals, best season and runs of each career through 2022.
WITH seasons AS (
    SELECT DISTINCT * FROM player_seasons
),
runs AS (
    SELECT *, season - row_number() OVER (PARTITION BY player_name ORDER BY season) AS run
    FROM seasons
    WHERE season <= 2022
)
SELECT player_name,
       count(*)::INT AS seasons_played,
       coalesce(sum(gp), 0)::BIGINT AS total_games,
       sum(pts::DOUBLE * gp) / nullif(sum(gp) FILTER (pts IS NOT NULL), 0) AS career_pts,
       first(season ORDER BY pts DESC, season) FILTER (pts IS NOT NULL) AS best_season,
       max(run_length)::INT AS longest_run,
       (count(DISTINCT run) - 1)::INT AS comebacks
FROM (SELECT *, count(*) OVER (PARTITION BY player_name, run) AS run_length FROM runs)
GROUP BY player_name
