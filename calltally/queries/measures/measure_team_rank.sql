-- uses: related_calls
SELECT week_start, known_manager_id AS manager_id, count(*) AS calls_handled,
       CASE WHEN known_manager_id IS NOT NULL
            THEN rank() OVER (PARTITION BY week_start, known_manager_id IS NULL ORDER BY count(*) DESC)
            END::INTEGER AS team_rank_by_volume
FROM related_calls
GROUP BY week_start, known_manager_id
