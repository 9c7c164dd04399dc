SELECT grouping(country_name, method, month)::INTEGER AS rolled_up, country_name, method, month,
       count(*) AS attempts,
       count(*) FILTER (status = 'Completed') AS completed,
       count(*) FILTER (status = 'Pending') AS pending,
       count(*) FILTER (status = 'Failed') AS failed,
       count(DISTINCT client_phone) AS payers,
       round((failed * 100000 // attempts) * 0.001, 2)::DECIMAL(18, 2) AS failure_pct
FROM (SELECT *, date_trunc('month', date_payment)::DATE AS month FROM payment)
LEFT JOIN client_profile ON phone = client_phone
GROUP BY CUBE (country_name, method, month)
HAVING count(*) > 0
