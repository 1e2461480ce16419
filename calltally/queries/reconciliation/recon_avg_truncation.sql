-- uses: daily_means
SELECT call_date, agent_num,
       trunc(mean_sec)::INTEGER AS aht_int_truncated,
       mean_sec AS aht_float_correct,
       mean_sec - trunc(mean_sec) AS truncation_loss_sec
FROM daily_means
WHERE truncation_loss_sec <> 0
ORDER BY round(truncation_loss_sec, 9) DESC, call_date, agent_num
LIMIT 20
