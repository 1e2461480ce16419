-- uses: valid_rows
SELECT * EXCLUDE (feed_no, line_no)
FROM valid_rows
QUALIFY row_number() OVER (PARTITION BY call_ref ORDER BY load_ts DESC, feed_no, line_no) = 1
