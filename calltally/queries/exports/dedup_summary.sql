-- uses: valid_rows
SELECT count(*) AS unioned_rows,
       count(*) - count(DISTINCT call_ref) AS duplicates_resolved,
       count(DISTINCT call_ref) AS clean_rows
FROM valid_rows
