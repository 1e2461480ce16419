-- uses: dedup_first_seen
SELECT source AS winning_source, count(*) AS calls_won FROM dedup_first_seen GROUP BY source
