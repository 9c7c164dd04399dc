-- All waits between a client's completed payments, in ascending order, for each country.
SELECT country_name, list(gap ORDER BY gap) AS gaps
FROM (
    SELECT country_name, epoch_us(date_payment) - lag(epoch_us(date_payment))
               OVER (PARTITION BY phone ORDER BY date_payment) AS gap
    FROM payment
    JOIN client_profile ON phone = client_phone
    WHERE status = 'Completed' AND date_payment IS NOT NULL
)
WHERE gap IS NOT NULL
GROUP BY country_name
