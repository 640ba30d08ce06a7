-- Components of the teammate graph, by passing on the smallest id until nothing changes.
WITH RECURSIVE lines AS (
    SELECT * FROM game_details
    QUALIFY row_number() OVER (PARTITION BY game_id, player_id ORDER BY loaded_at DESC) = 1
),
links AS (
    SELECT DISTINCT a.player_id AS near, b.player_id AS far
    FROM lines AS a JOIN lines AS b USING (game_id, team_abbreviation)
),
labels(player_id, label) USING KEY (player_id) AS (
    SELECT DISTINCT player_id, player_id FROM lines
    UNION ALL
    SELECT far, min(changed.label)
    FROM labels AS changed
    JOIN links ON near = changed.player_id
    JOIN recurring.labels AS known ON far = known.player_id
    WHERE changed.label < known.label
    GROUP BY far
)
SELECT player_id, label AS component_id, count(*) OVER (PARTITION BY label) AS component_size
FROM labels
