-- uses: valid_rows
SELECT load_name, clean_rows, invalid_duration_rows,
       invalid_duration_rows = 0 AS passed,
       CASE WHEN invalid_duration_rows = 0 THEN clean_rows ELSE 0 END AS rows_written
FROM (VALUES ('all_feeds', ''), ('without_corrections', 'qa_corrections')) loads (load_name, left_out),
LATERAL (
    SELECT count(*) AS clean_rows, count(*) FILTER (duration_sec <= 0) AS invalid_duration_rows
    FROM (
        SELECT first(duration_sec ORDER BY load_ts DESC, feed_no, line_no) AS duration_sec
        FROM valid_rows
        WHERE source <> left_out
        GROUP BY call_ref
    )
)
