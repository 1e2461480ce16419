-- uses: dedup_latest
SELECT * FROM dedup_latest
