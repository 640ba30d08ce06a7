-- Snapshot rows whose newest attributes differ from the greatest ones.
WITH seasons AS (
    SELECT DISTINCT * FROM player_seasons
),
spine AS (
    SELECT player_name, unnest(generate_series(greatest(min(season), 1996), 2022))::INT AS current_season
    FROM seasons
    GROUP BY player_name
),
replay AS (
    SELECT player_name, current_season,
           arg_max(height, season) FILTER (height IS NOT NULL) AS height,
           arg_max(college, season) FILTER (college IS NOT NULL) AS college,
           arg_max(country, season) FILTER (country IS NOT NULL) AS country,
           arg_max(draft_year, season) FILTER (draft_year IS NOT NULL) AS draft_year,
           arg_max(draft_round, season) FILTER (draft_round IS NOT NULL) AS draft_round,
           arg_max(draft_number, season) FILTER (draft_number IS NOT NULL) AS draft_number
    FROM spine JOIN seasons USING (player_name)
    WHERE season <= current_season
    GROUP BY player_name, current_season
),
backfill AS (
    SELECT player_name, current_season, max(COLUMNS('^(height|college|country|draft_.*)$'))
    FROM spine JOIN seasons USING (player_name)
    GROUP BY player_name, current_season
)
SELECT 'replay' AS version, * FROM (FROM replay EXCEPT FROM backfill)
UNION ALL
SELECT 'backfill' AS version, * FROM (FROM backfill EXCEPT FROM replay)
