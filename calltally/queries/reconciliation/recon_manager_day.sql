-- uses: calls, manager_rollup
SELECT * FROM manager_rollup WHERE call_date = (SELECT min(call_date) FROM calls)
