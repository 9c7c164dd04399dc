-- uses: sales, session_facts
SELECT date_trunc('month', day)::DATE AS month,
       ifnull(sum(net), 0)::DECIMAL(28, 2) AS collected,
       ifnull(sum(worth), 0)::DECIMAL(28, 2) AS realized,
       (sum(collected - realized) OVER (ORDER BY month))::DECIMAL(28, 2) AS balance
FROM (
    SELECT date_payment::DATE AS day, net_amount AS net, NULL AS worth FROM sales
    UNION ALL
    SELECT day, NULL, price_per_session
    FROM session_facts
    JOIN training_session USING (session_id, status)
    JOIN schedule_trainer USING (schedule_id)
    WHERE status = 'Completed'
)
WHERE day IS NOT NULL
GROUP BY month
