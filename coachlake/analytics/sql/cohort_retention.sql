-- uses: visits
SELECT cohort_month, date_diff('month', cohort_month, date_trunc('month', day))::INTEGER AS months_since,
       count(DISTINCT client_phone) AS active_clients, cohort_size,
       round((active_clients * 100000 // cohort_size) * 0.001, 2)::DECIMAL(18, 2) AS retention_pct
FROM visits
JOIN (
    SELECT client_phone, date_trunc('month', min(day))::DATE AS cohort_month,
           count(*) OVER (PARTITION BY cohort_month) AS cohort_size
    FROM visits
    GROUP BY client_phone
) USING (client_phone)
GROUP BY cohort_month, months_since, cohort_size
