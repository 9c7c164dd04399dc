-- uses: sales
SELECT date_payment::DATE AS payment_day,
       count(*) AS payments,
       ifnull(sum(gross_amount), 0)::DECIMAL(28, 2) AS gross_revenue,
       ifnull(sum(discount_amount), 0)::DECIMAL(28, 2) AS total_discounts,
       ifnull(sum(net_amount), 0)::DECIMAL(28, 2) AS net_revenue
FROM sales
GROUP BY ALL
