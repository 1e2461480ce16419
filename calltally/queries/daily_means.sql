-- uses: calls
SELECT agent_num, call_date, sum(duration_sec)::DOUBLE / count(*) AS mean_sec,
       row_number() OVER (PARTITION BY agent_num ORDER BY call_date) AS day_no
FROM calls
GROUP BY agent_num, call_date
