-- Each actor's films and distinct co-stars, from all pairs.
SELECT a.actorid AS actor_id, count(DISTINCT filmid) AS film_count, count(DISTINCT b.actorid) - 1 AS costars
FROM actor_films AS a JOIN actor_films AS b USING (filmid)
GROUP BY a.actorid
