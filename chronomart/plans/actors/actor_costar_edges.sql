-- Shared films per pair of actors.
WITH credits AS (
    SELECT DISTINCT * FROM actor_films
)
SELECT a.actorid AS subject_id, b.actorid AS object_id, count(*) AS num_films,
       min(a.year) AS first_year, max(a.year) AS last_year
FROM credits AS a JOIN credits AS b ON a.filmid = b.filmid AND a.actorid > b.actorid
GROUP BY ALL
