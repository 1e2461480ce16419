-- uses: screened_rows
SELECT raw.agent_id AS agent_id_raw, agent_num, count(*) AS row_count FROM screened_rows GROUP BY ALL
