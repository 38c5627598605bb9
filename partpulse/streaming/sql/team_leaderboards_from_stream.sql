-- uses: team_leaderboards
SELECT * FROM team_leaderboards
