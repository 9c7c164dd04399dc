-- uses: sales
SELECT country_name,
       count(DISTINCT phone) AS unique_payers,
       count(*) AS payments_count,
       sum(net_amount)::DECIMAL(28, 2) AS total_revenue,
       round(((total_revenue * 1000)::BIGINT // unique_payers) * 0.001, 2)::DECIMAL(28, 2)
           AS revenue_per_payer
FROM sales
JOIN client_profile ON phone = client_phone
GROUP BY country_name
ORDER BY total_revenue DESC NULLS FIRST
