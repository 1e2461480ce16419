-- uses: related_calls
SELECT *
FROM (SELECT week_start, manager_assignment_status, count(*) AS calls_handled FROM related_calls GROUP BY ALL)
JOIN (
    SELECT week_start,
           count(*) FILTER (unmapped) AS unmapped_call_count,
           count(DISTINCT agent_num) FILTER (unmapped) AS unmapped_agent_count,
           avg(unmapped::INTEGER) AS unmapped_call_pct
    FROM related_calls
    GROUP BY ALL
) USING (week_start)
