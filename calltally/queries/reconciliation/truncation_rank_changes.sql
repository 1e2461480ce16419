-- uses: agent_scorecard
SELECT call_date, agent_num, manager_id, avg_handle_time_sec,
       trunc(avg_handle_time_sec)::INTEGER AS aht_int_truncated,
       rank_within_team_by_speed AS true_rank,
       rank() OVER (PARTITION BY call_date, manager_id ORDER BY trunc(avg_handle_time_sec))::INTEGER AS truncated_rank
FROM agent_scorecard
QUALIFY true_rank <> truncated_rank
