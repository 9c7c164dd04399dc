-- uses: sales
SELECT *,
       (1 + 5 * (rank() OVER (ORDER BY last_paid) - 1) // count(*) OVER ())::INTEGER AS recency_score,
       (1 + 5 * (rank() OVER (ORDER BY payments) - 1) // count(*) OVER ())::INTEGER AS frequency_score,
       (1 + 5 * (rank() OVER (ORDER BY net_revenue) - 1) // count(*) OVER ())::INTEGER AS spend_score
FROM (
    SELECT client_phone, max(date_payment)::DATE AS last_paid, count(*) AS payments,
           ifnull(sum(net_amount), 0)::DECIMAL(28, 2) AS net_revenue
    FROM sales
    WHERE client_phone IS NOT NULL AND date_payment IS NOT NULL
    GROUP BY client_phone
)
