-- Shortest chains of shared films from the actor with the most films.
WITH RECURSIVE links AS (
    SELECT DISTINCT a.actorid AS near, b.actorid AS far
    FROM actor_films AS a JOIN actor_films AS b USING (filmid)
),
reached(actor_id, hops, via_actor_id) USING KEY (actor_id) AS (
    (SELECT actorid, 0, NULL::VARCHAR FROM actor_films
     GROUP BY actorid ORDER BY count(DISTINCT filmid) DESC, actorid LIMIT 1)
    UNION ALL
    SELECT far, min(hops) + 1, min(near)
    FROM reached JOIN links ON near = actor_id
    WHERE far NOT IN (SELECT actor_id FROM recurring.reached)
    GROUP BY far
)
SELECT DISTINCT actorid AS actor_id, hops, via_actor_id
FROM actor_films LEFT JOIN reached ON actorid = reached.actor_id
