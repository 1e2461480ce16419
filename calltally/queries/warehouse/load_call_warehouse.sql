-- uses: dedup_latest
SELECT * FROM dedup_latest QUALIFY min(duration_sec) OVER () > 0
