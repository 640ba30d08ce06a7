-- Ten PageRank steps over the explicit graph of shared games.
WITH RECURSIVE lines AS (
    SELECT * FROM game_details
    QUALIFY row_number() OVER (PARTITION BY game_id, player_id ORDER BY loaded_at DESC) = 1
),
shares AS (
    SELECT a.player_id AS giver, b.player_id AS taker,
           count(*) / sum(count(*)) OVER (PARTITION BY a.player_id) AS share
    FROM lines AS a JOIN lines AS b ON a.game_id = b.game_id AND a.player_id <> b.player_id
    GROUP BY a.player_id, b.player_id
),
scores(step, player_id, score) AS (
    SELECT 0, player_id, 1 / count(*) OVER () FROM lines GROUP BY player_id
    UNION ALL
    SELECT step + 1, player_id,
           (0.15 + 0.85 * sum(if(received IS NULL, score, 0)) OVER ()) / count(*) OVER ()
               + 0.85 * coalesce(received, 0)
    FROM scores
    LEFT JOIN (
        SELECT taker, sum(score * share) AS received
        FROM scores JOIN shares ON giver = player_id
        GROUP BY taker
    ) ON taker = player_id
    WHERE step < 10
)
SELECT player_id, score FROM scores WHERE step = 10
