-- uses: sales
SELECT package_id, package.client_phone,
       count(payment_id) AS completed_payments,
       ifnull(sum(net_amount), 0)::DECIMAL(28, 2) AS paid_net,
       ifnull(sum(net_amount) FILTER (turn > 1), 0)::DECIMAL(28, 2) AS repeat_net,
       ifnull(sessions, 0) AS completed_sessions,
       CASE WHEN completed_payments = 0 THEN if(completed_sessions > 0, 'used_unpaid', 'unpaid')
            WHEN completed_payments = 1 THEN 'paid'
            ELSE 'paid_repeatedly' END AS payment_state
FROM training_package AS package
LEFT JOIN (
    SELECT *, row_number() OVER (PARTITION BY package_id ORDER BY date_payment NULLS LAST, payment_id)
                  AS turn
    FROM sales
) USING (package_id)
LEFT JOIN (
    SELECT package_id, count(*) AS sessions FROM training_session WHERE status = 'Completed' GROUP BY ALL
) USING (package_id)
GROUP BY package_id, package.client_phone, sessions
