-- uses: daily_means
SELECT agent_num, count(*) AS active_days, count(gap) AS stretched_days,
       if(avg(gap) < 1e-6, 0, avg(gap)) AS mean_gap_sec,
       if(max(gap) < 1e-6, 0, max(gap)) AS max_gap_sec
FROM (
    SELECT d.agent_num,
           CASE WHEN min(w.call_date) < d.call_date - 6
                THEN abs(avg(w.mean_sec) - avg(w.mean_sec) FILTER (w.call_date >= d.call_date - 6)) END AS gap
    FROM daily_means d
    JOIN daily_means w ON w.agent_num = d.agent_num AND d.day_no - w.day_no BETWEEN 0 AND 6
    GROUP BY d.agent_num, d.call_date
)
GROUP BY agent_num
