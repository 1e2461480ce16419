-- uses: related_calls
SELECT year_month, nullif(reason, '') AS reason,
       count(*) AS calls_handled,
       avg(duration_sec) AS avg_handle_time_sec,
       avg(resolved_flag::INTEGER) AS resolution_rate,
       count(DISTINCT agent_num) AS active_agents,
       count(*) / sum(count(*)) OVER (PARTITION BY year_month) AS share_of_month
FROM related_calls
GROUP BY 1, 2
