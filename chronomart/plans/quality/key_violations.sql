-- Key values of the sources that repeat or hold a null.
WITH keys AS (
    SELECT 'player_seasons' AS table_name, [player_name, season::VARCHAR] AS parts FROM player_seasons
    UNION ALL SELECT 'actor_films', [actorid, filmid] FROM actor_films
    UNION ALL SELECT 'games', [game_id::VARCHAR] FROM games
    UNION ALL SELECT 'game_details', [game_id::VARCHAR, player_id::VARCHAR] FROM game_details
    UNION ALL SELECT 'teams', [team_id::VARCHAR] FROM teams
    UNION ALL SELECT 'user_events', [event_id::VARCHAR] FROM user_events
    UNION ALL SELECT 'raw_logs', [txn_id::VARCHAR] FROM raw_logs
)
SELECT table_name, array_to_string([coalesce(part, '<null>') FOR part IN parts], '|') AS key_text,
       if(list_count(parts) < len(parts), 'null_key', 'duplicate') AS violation, row_count
FROM (SELECT table_name, parts, count(*) AS row_count FROM keys GROUP BY ALL)
WHERE row_count > 1 OR violation = 'null_key'
