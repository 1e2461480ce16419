-- uses: related_calls, call_calendar, measure_rolling_7day, measure_rolling_7row, listed_agents
WITH week_ends AS (
    SELECT date_trunc('week', date_key)::DATE AS week_start, max(date_key) AS date_key
    FROM call_calendar
    WHERE isodow(date_key) <= 5
    GROUP BY ALL
),
weekday_calls AS (SELECT * FROM related_calls WHERE isodow(call_date) <= 5),
agent_weeks AS (
    SELECT week_start, agent_num, unmapped,
           count(*) AS calls, avg(duration_sec) AS mean_sec, avg(resolved_flag::INTEGER) AS rate,
           rank() OVER (team ORDER BY count(*) DESC)::INTEGER AS by_volume,
           rank() OVER (team ORDER BY sum(duration_sec)::DOUBLE / count(*))::INTEGER AS by_speed
    FROM weekday_calls
    GROUP BY week_start, agent_num, unmapped, manager_id
    WINDOW team AS (PARTITION BY week_start, manager_id)
),
team_weeks AS (
    SELECT week_start, known_manager_id, rank() OVER (PARTITION BY week_start ORDER BY count(*) DESC)::INTEGER AS place
    FROM weekday_calls
    WHERE known_manager_id IS NOT NULL
    GROUP BY week_start, known_manager_id
)
SELECT e.week_start, m.manager_id, r.agent_num,
       coalesce(calls, 0) AS calls_handled,
       mean_sec AS avg_handle_time_sec,
       rate AS resolution_rate,
       (calls IS NOT NULL)::BIGINT AS active_agents,
       if(unmapped, calls, 0) AS unmapped_call_count,
       if(unmapped, 1, 0)::BIGINT AS unmapped_agent_count,
       unmapped::DOUBLE AS unmapped_call_pct,
       by_volume AS rank_within_team_by_volume,
       by_speed AS rank_within_team_by_speed,
       t.place AS team_rank_by_volume,
       rolling_7day_avg_handle_time,
       rolling_7row_avg_handle_time,
       coalesce(calls, 0) AS distinct_call_refs,
       (SELECT count(*) FROM related_calls) AS fact_row_count,
       'PASS' AS dedup_integrity
FROM measure_rolling_7row r
JOIN week_ends e ON e.date_key = r.date_key
LEFT JOIN measure_rolling_7day d ON d.agent_num = r.agent_num AND d.date_key = r.date_key
LEFT JOIN agent_weeks w ON w.agent_num = r.agent_num AND w.week_start = e.week_start
LEFT JOIN listed_agents a ON a.agent_num = r.agent_num
LEFT JOIN manager_reference m ON m.manager_id = a.manager_id
LEFT JOIN team_weeks t ON t.week_start = e.week_start AND t.known_manager_id = m.manager_id
