-- uses: agent_scorecard
SELECT * EXCLUDE (manager_name, agent_name, rank_within_team_by_speed)
FROM agent_scorecard
QUALIFY call_date = min(call_date) OVER ()
