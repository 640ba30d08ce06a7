-- One vertex per game.
WITH decided AS (
    SELECT *, if(home_team_wins = 1, home_team_id, visitor_team_id) AS winning_team FROM games
)
SELECT game_id::VARCHAR AS identifier, 'game' AS type,
       to_json(struct_pack(pts_home, pts_away, winning_team)) AS properties,
       pts_home, pts_away, winning_team
FROM decided
