-- uses: related_calls, daily_means
SELECT agent_num, manager_id, as_of_date, calls_today, calls_week,
       CASE WHEN calls_today > 0 THEN rank() OVER (team ORDER BY calls_today DESC) END::INTEGER AS rank_today,
       rank() OVER (team ORDER BY calls_week DESC)::INTEGER AS rank_week,
       seconds / calls_week AS avg_handle_time_week,
       sum(seconds) OVER team / sum(calls_week) OVER team AS team_avg_handle_time_week,
       (SELECT avg(mean_sec) FROM daily_means d
        WHERE d.agent_num = w.agent_num AND as_of_date - d.call_date BETWEEN 0 AND 6) AS rolling_7day_now,
       (SELECT avg(mean_sec) FROM daily_means d
        WHERE d.agent_num = w.agent_num AND as_of_date - d.call_date BETWEEN 7 AND 13) AS rolling_7day_before
FROM (
    SELECT agent_num, manager_id, as_of_date,
           count(*) FILTER (call_date = as_of_date) AS calls_today, count(*) AS calls_week, sum(duration_sec) AS seconds
    FROM (SELECT *, max(call_date) OVER () AS as_of_date FROM related_calls)
    WHERE week_start = date_trunc('week', as_of_date)
    GROUP BY ALL
) w
WINDOW team AS (PARTITION BY manager_id)
