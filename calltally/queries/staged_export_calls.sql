-- uses: stageable_rows
SELECT *
FROM stageable_rows
WHERE agent_num IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY call_ref ORDER BY load_ts DESC, arrival_no DESC) = 1
