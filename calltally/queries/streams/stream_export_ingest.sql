-- uses: screened_rows
SELECT source, coalesce(reject_reason, 'accepted') AS outcome,
       count(*) AS row_count,
       (sum(seconds) FILTER (reject_reason IS NULL))::BIGINT AS total_duration_sec,
       max(load_ts) FILTER (reject_reason IS NULL) AS latest_load_ts
FROM screened_rows
GROUP BY source, outcome
