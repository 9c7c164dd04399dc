SELECT session_id, location, status, date_trunc('month', day)::DATE AS month,
       CASE WHEN regexp_matches(location, 'gym', 'i') THEN 'Gym'
            WHEN regexp_matches(location, 'online|home', 'i') THEN 'Online'
            WHEN regexp_matches(location, 'outdoor', 'i') THEN 'Outdoor'
            ELSE 'Other' END AS place_type
FROM training_session
JOIN schedule_trainer USING (schedule_id)
WHERE status IN ('Planned', 'Completed')
