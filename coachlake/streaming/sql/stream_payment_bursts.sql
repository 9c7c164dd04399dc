WITH marked AS (
    SELECT *, (date_payment <= lag(date_payment) OVER history + INTERVAL 30 MINUTES) IS NOT TRUE AS opens
    FROM payment
    WHERE status = 'Failed' AND client_phone IS NOT NULL AND date_payment IS NOT NULL
    WINDOW history AS (PARTITION BY client_phone ORDER BY date_payment, payment_id)
), numbered AS (
    SELECT *, count(*) FILTER (opens) OVER (PARTITION BY client_phone ORDER BY date_payment) AS burst
    FROM marked
)
SELECT client_phone, min(date_payment) AS first_at, max(date_payment) AS last_at,
       count(*) AS failures, count(DISTINCT package_id) AS packages
FROM numbered
GROUP BY client_phone, burst
HAVING count(*) >= 3
