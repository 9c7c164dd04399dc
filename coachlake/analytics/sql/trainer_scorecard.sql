-- uses: session_facts
SELECT trainer_id,
       (SELECT count(*) FROM client_profile WHERE trainer_id = trainer.trainer_id) AS assigned_clients,
       (SELECT count(*) FROM schedule_trainer WHERE trainer_id = trainer.trainer_id) AS slots,
       (SELECT count(*) FROM news WHERE trainer_id = trainer.trainer_id) AS posts,
       ifnull(sessions, 0) AS completed_sessions,
       ifnull(revenue, 0)::DECIMAL(28, 2) AS realized_revenue,
       ifnull(reviews, 0) AS ratings,
       round(((stars * 1000)::BIGINT // reviews) * 0.001, 2)::DECIMAL(18, 2) AS avg_rating,
       rank() OVER (ORDER BY ifnull(revenue, 0) DESC) AS revenue_rank
FROM trainer
LEFT JOIN (
    SELECT trainer_id, count(*) AS sessions, sum(price_per_session) AS revenue
    FROM session_facts WHERE status = 'Completed' GROUP BY ALL
) USING (trainer_id)
LEFT JOIN (
    SELECT trainer_id, count(*) AS reviews, sum(rating) AS stars
    FROM review JOIN client_profile ON phone = client_phone WHERE rating BETWEEN 1 AND 5 GROUP BY ALL
) USING (trainer_id)
