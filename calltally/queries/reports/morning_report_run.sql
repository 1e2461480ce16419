-- uses: version_audit, agent_scorecard, rolling_7day_handle_time, manager_rollup, unmapped_daily
SELECT report_name, row_count, coalesce(total, 0)::BIGINT AS control_total, first_date, last_date
FROM (
    SELECT 'agent_scorecard', count(*), sum(calls_handled), min(call_date), max(call_date) FROM agent_scorecard
    UNION ALL
    SELECT 'version_audit', count(*), sum(version_count), NULL, NULL FROM version_audit
    UNION ALL
    SELECT 'rolling_7day_handle_time', count(*), sum(days_with_calls_in_window), min(call_date), max(call_date)
    FROM rolling_7day_handle_time
    UNION ALL
    SELECT 'manager_rollup', count(*), sum(team_calls_handled), min(call_date), max(call_date) FROM manager_rollup
    UNION ALL
    SELECT 'unmapped_daily', count(*), sum(unmapped_call_count), min(call_date), max(call_date) FROM unmapped_daily
) figures (report_name, row_count, total, first_date, last_date)
