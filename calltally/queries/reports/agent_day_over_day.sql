-- uses: agent_scorecard
SELECT d.agent_num, d.call_date, d.manager_id, d.calls_handled, d.rank_within_team_by_volume,
       p.call_date AS previous_date,
       d.calls_handled - p.calls_handled AS calls_change,
       p.rank_within_team_by_volume - d.rank_within_team_by_volume AS places_gained
FROM agent_scorecard d
ASOF LEFT JOIN agent_scorecard p ON p.agent_num = d.agent_num AND d.call_date > p.call_date
