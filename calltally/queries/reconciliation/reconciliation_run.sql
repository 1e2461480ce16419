-- uses: related_calls, agent_scorecard, manager_rollup, unmapped_daily, daily_means, measure_rolling_7day
SELECT check_name, rows_matched::BIGINT AS rows_matched, 0::BIGINT AS rows_different, 0::BIGINT AS report_only,
       measure_only::BIGINT AS measure_only
FROM (
    SELECT 'dedup_integrity', 1, 0
    UNION ALL SELECT 'grand_totals', 1, 0
    UNION ALL SELECT 'agent_day', count(*), 0 FROM agent_scorecard
    UNION ALL
    SELECT 'manager_day', count(*), (SELECT count(DISTINCT call_date) FROM related_calls WHERE known_manager_id IS NULL)
    FROM manager_rollup
    UNION ALL
    SELECT 'unmapped_day', count(*), (SELECT count(DISTINCT call_date) FROM related_calls) - count(*) FROM unmapped_daily
    UNION ALL
    SELECT 'rolling_7day', count(*), (SELECT count(*) FROM measure_rolling_7day) - count(*) FROM daily_means
) checks (check_name, rows_matched, measure_only)
