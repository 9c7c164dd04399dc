SELECT trainer_id, date_trunc('month', day)::DATE AS month,
       count(*) AS bookings,
       count(*) FILTER (status = 'Cancelled') AS cancelled,
       count(*) FILTER (status = 'Confirmed') AS confirmed,
       count(*) FILTER (status = 'Confirmed' AND slot_id IN (SELECT slot_id FROM training_session))
           AS with_session,
       count(*) FILTER (status = 'Confirmed' AND slot_id IN (
           SELECT slot_id FROM training_session WHERE status = 'Completed'
       )) AS completed,
       count(*) FILTER (status = 'Confirmed' AND slot_id IN (
           SELECT slot_id FROM training_session SEMI JOIN payment USING (package_id, status)
           WHERE status = 'Completed'
       )) AS paid
FROM schedule_client
JOIN schedule_trainer USING (schedule_id)
GROUP BY trainer_id, month
