-- One vertex per team.
WITH clubs AS (
    SELECT DISTINCT *, yearfounded AS year_founded FROM teams
)
SELECT team_id::VARCHAR AS identifier, 'team' AS type,
       to_json(struct_pack(abbreviation, nickname, city, arena, year_founded)) AS properties,
       abbreviation, nickname, city, arena, year_founded
FROM clubs
