-- uses: related_calls
SELECT call_ref, agent_num, agent_name, manager_assignment_status, known_manager_id AS manager_id, manager_name, title,
       call_date, isodow(call_date)::TINYINT AS day_of_week, isodow(call_date) <= 5 AS is_weekday,
       week(call_date)::TINYINT AS iso_week, year_month, duration_sec, reason, resolved_flag
FROM related_calls
