-- uses: related_calls, relisted_agents
WITH moves AS (
    SELECT c.manager_id AS old_id, if(r.agent_num IS NULL, c.manager_id, r.manager_id) AS new_id
    FROM related_calls c
    LEFT JOIN relisted_agents r ON r.agent_num = c.agent_num
)
SELECT manager_id,
       count(*) FILTER (was) AS calls_before,
       count(*) FILTER (now) AS calls_after,
       count(*) FILTER (now AND NOT was) AS calls_gained,
       count(*) FILTER (was AND NOT now) AS calls_lost
FROM (
    SELECT old_id AS manager_id, true AS was, old_id IS NOT DISTINCT FROM new_id AS now FROM moves
    UNION ALL
    SELECT new_id, false, true FROM moves WHERE old_id IS DISTINCT FROM new_id
)
GROUP BY manager_id
