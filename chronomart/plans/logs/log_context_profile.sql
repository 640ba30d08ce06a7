-- Lines and values per key of the context.
WITH messages AS (
    SELECT *, if(json_valid(msg) AND regexp_matches(msg, '^\s*\{'), msg, NULL) AS message FROM raw_logs
),
tallies AS (
    SELECT entry.key AS context_key, entry.value ->> '$' AS text, count(*) AS lines
    FROM (FROM messages WHERE json_type(message, '$.ctx') = 'OBJECT'), json_each(message, '$.ctx') AS entry
    GROUP BY ALL
)
SELECT context_key, sum(lines)::BIGINT AS line_count,
       coalesce(sum(lines) FILTER (text IS NULL), 0)::BIGINT AS null_count, count(text) AS distinct_values,
       first(text ORDER BY lines DESC, text) FILTER (text IS NOT NULL) AS top_value
FROM tallies
GROUP BY context_key
