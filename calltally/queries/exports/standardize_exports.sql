-- uses: valid_rows
SELECT * EXCLUDE (feed_no) FROM valid_rows
