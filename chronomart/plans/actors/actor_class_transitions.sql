-- Actors per year and pair of consecutive states.
WITH credits AS (
    SELECT DISTINCT * FROM actor_films
),
spine AS (
    SELECT actorid, unnest(generate_series(min(year), (SELECT max(year) FROM credits)))::INT AS current_year
    FROM credits
    GROUP BY actorid
),
states AS (
    SELECT actorid, current_year, avg(rating::DOUBLE) AS mean,
           CASE WHEN max(year) < current_year THEN 'inactive' WHEN mean > 8 THEN 'star'
                WHEN mean > 7 THEN 'good' WHEN mean > 6 THEN 'average' ELSE 'bad' END AS state
    FROM spine JOIN credits USING (actorid)
    WHERE year <= current_year
    GROUP BY actorid, current_year
)
SELECT now.current_year AS year, coalesce(earlier.state, 'new') AS from_state, now.state AS to_state,
       count(*) AS actor_count
FROM states AS now
LEFT JOIN states AS earlier ON earlier.actorid = now.actorid AND earlier.current_year = now.current_year - 1
GROUP BY ALL
