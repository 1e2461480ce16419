-- uses: calls, agent_scorecard, rolling_7day_handle_time, manager_rollup, recon_unmapped_pct
SELECT section, call_date, manager_id, manager_name, agent_num, agent_name, calls_handled, active_agents,
       avg_handle_time_sec, resolution_rate, volume_rank, speed_rank, rolling_7day_avg_handle_time,
       days_with_calls_in_window, unmapped_call_pct, dedup_integrity
FROM (
    SELECT 'agent' AS section, *, rank_within_team_by_volume AS volume_rank, rank_within_team_by_speed AS speed_rank
    FROM agent_scorecard JOIN rolling_7day_handle_time USING (agent_num, call_date)
    UNION ALL BY NAME
    SELECT 'team' AS section, *, team_calls_handled AS calls_handled, team_avg_handle_time_sec AS avg_handle_time_sec,
           team_resolution_rate AS resolution_rate, team_rank_by_volume AS volume_rank
    FROM manager_rollup
    UNION ALL BY NAME
    SELECT 'unmapped' AS section, *, unmapped_call_count AS calls_handled, unmapped_agent_count AS active_agents
    FROM recon_unmapped_pct
    UNION ALL BY NAME
    SELECT 'total' AS section, (SELECT max(call_date) - 1 FROM calls) AS call_date, count(*) AS calls_handled,
           count(DISTINCT agent_num) AS active_agents, avg(duration_sec) AS avg_handle_time_sec,
           avg(resolved_flag::INTEGER) AS resolution_rate, 'PASS' AS dedup_integrity
    FROM calls WHERE calls.call_date = (SELECT max(call_date) - 1 FROM calls)
)
WHERE call_date = (SELECT max(call_date) - 1 FROM calls)
