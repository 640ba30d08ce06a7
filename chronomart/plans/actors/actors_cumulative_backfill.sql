-- Every cumulative actors snapshot, through the last year with a film.
WITH credits AS (
    SELECT DISTINCT * FROM actor_films
),
spine AS (
    SELECT actorid, unnest(generate_series(min(year), (SELECT max(year) FROM credits)))::INT AS current_year
    FROM credits
    GROUP BY actorid
),
snapshots AS (
    SELECT actorid AS actor_id,
           last(actor ORDER BY year, actor) AS actor_name,
           list({film: film, votes: votes, rating: rating, filmid: filmid} ORDER BY year, filmid) AS films,
           CASE WHEN avg(rating::DOUBLE) > 8 THEN 'star' WHEN avg(rating::DOUBLE) > 7 THEN 'good'
                WHEN avg(rating::DOUBLE) > 6 THEN 'average' ELSE 'bad' END AS quality_class,
           max(year) = current_year AS is_active,
           current_year
    FROM spine JOIN credits USING (actorid)
    WHERE year <= current_year
    GROUP BY actorid, current_year
)
SELECT * FROM snapshots
