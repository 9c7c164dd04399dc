-- The weekly counts that are forecast.
SELECT type_session, date_trunc('week', day)::DATE AS week_start, count(*) AS sessions
FROM training_session
JOIN schedule_trainer USING (schedule_id)
WHERE status IN ('Planned', 'Completed') AND type_session IS NOT NULL
GROUP BY ALL
