-- uses: agent_scorecard, manager_rollup, unmapped_daily
SELECT 'vw_daily_agent_scorecard' AS view_name, call_date, manager_id, manager_name, agent_num, agent_name,
       calls_handled AS calls, NULL::BIGINT AS agents, avg_handle_time_sec, resolution_rate, rank_within_team_by_volume
FROM agent_scorecard
UNION ALL
SELECT 'vw_manager_daily_rollup', call_date, manager_id, manager_name, NULL, NULL,
       team_calls_handled, active_agents, team_avg_handle_time_sec, team_resolution_rate, NULL
FROM manager_rollup
UNION ALL
SELECT 'vw_data_quality_unmapped', call_date, NULL, NULL, NULL, NULL,
       unmapped_call_count, unmapped_agent_count, NULL, NULL, NULL
FROM unmapped_daily
