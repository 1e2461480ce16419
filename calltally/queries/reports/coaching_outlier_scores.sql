-- uses: related_calls
SELECT * REPLACE (
    CASE WHEN abs(handle_time_z) <= 1e-9 THEN 0 ELSE handle_time_z END AS handle_time_z,
    CASE WHEN abs(resolution_z) <= 1e-9 THEN 0 ELSE resolution_z END AS resolution_z
)
FROM (
    SELECT *,
           CASE WHEN count(DISTINCT avg_handle_time_sec) OVER team > 1
                THEN (avg_handle_time_sec - avg(avg_handle_time_sec) OVER team) / stddev_samp(avg_handle_time_sec) OVER team
                END AS handle_time_z,
           CASE WHEN count(DISTINCT resolution_rate) OVER team > 1
                THEN (resolution_rate - avg(resolution_rate) OVER team) / stddev_samp(resolution_rate) OVER team
                END AS resolution_z
    FROM (
        SELECT agent_num, manager_id, count(*) AS calls_handled,
               avg(duration_sec) AS avg_handle_time_sec, avg(resolved_flag::INTEGER) AS resolution_rate
        FROM related_calls
        GROUP BY ALL
    )
    WINDOW team AS (PARTITION BY manager_id)
)
