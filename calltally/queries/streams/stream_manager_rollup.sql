-- uses: manager_rollup
SELECT * FROM manager_rollup
