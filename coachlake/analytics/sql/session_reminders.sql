SELECT client_phone, first_name_client, session_id, type_session, day, start_at, location,
       slot.trainer_id, (day - DATE '2026-01-01')::INTEGER AS days_until,
       count(*) OVER (PARTITION BY client_phone) AS upcoming_sessions
FROM training_session AS session
JOIN schedule_trainer AS slot USING (schedule_id)
JOIN schedule_client AS booking USING (slot_id)
JOIN client_profile ON phone = client_phone
WHERE session.status = 'Planned' AND booking.status IS DISTINCT FROM 'Cancelled'
  AND day >= DATE '2026-01-01'
QUALIFY row_number() OVER (PARTITION BY client_phone ORDER BY day, start_at, session_id) = 1
