-- uses: agent_scorecard
SELECT call_date, agent_num, calls_handled, avg_handle_time_sec, resolution_rate FROM agent_scorecard
