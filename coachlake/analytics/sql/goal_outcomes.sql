-- uses: weight_progress
SELECT goal, (floor(age / 10) * 10)::INTEGER AS age_band,
       count(*) AS measured_clients,
       count(*) FILTER (weight_change < 0) AS lost_weight,
       round(((sum(weight_change) * 1000)::BIGINT // count(*)) * 0.001, 2)::DECIMAL(18, 2) AS avg_change,
       median(weight_change::DECIMAL(18, 3))::DECIMAL(18, 3) AS median_change,
       round((ifnull(sum(sessions), 0)::BIGINT * 1000 // count(*)) * 0.001, 2)::DECIMAL(18, 2)
           AS avg_sessions
FROM weight_progress
JOIN client_profile ON phone = client_phone
LEFT JOIN (
    SELECT client_phone, count(*) AS sessions
    FROM training_session AS session JOIN schedule_client USING (slot_id)
    WHERE session.status = 'Completed'
    GROUP BY ALL
) USING (client_phone)
WHERE weight_progress.weighings >= 2
GROUP BY goal, age_band
