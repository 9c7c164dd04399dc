SELECT location, type_session, count(*) AS est_sessions,
       (sum(count(*)) OVER ())::BIGINT AS total_sessions
FROM training_session
JOIN schedule_trainer USING (schedule_id)
WHERE status IN ('Planned', 'Completed') AND location IS NOT NULL AND type_session IS NOT NULL
GROUP BY location, type_session
QUALIFY est_sessions * 1000 >= total_sessions
