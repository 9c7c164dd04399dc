SELECT session_id, client_phone,
       day AS current_session_date,
       lead(day) OVER calendar AS next_session_date,
       (lead(day) OVER calendar - day)::INTEGER AS days_until_next_session,
       type_session, session.status
FROM training_session AS session
JOIN schedule_trainer USING (schedule_id)
JOIN schedule_client USING (slot_id)
WHERE client_phone IN (SELECT phone FROM client_profile)
WINDOW calendar AS (PARTITION BY client_phone ORDER BY day, session_id)
ORDER BY client_phone, day, session_id
