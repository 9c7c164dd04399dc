-- uses: weighings
SELECT *, (weight_client - avg_weight_28d)::DECIMAL(18, 2) AS deviation
FROM (
    SELECT *, count(*) OVER period AS weighings_28d,
           round(((sum(weight_client) OVER period * 1000)::BIGINT // count(*) OVER period) * 0.001, 2)
               ::DECIMAL(18, 2) AS avg_weight_28d
    FROM weighings
    WINDOW period AS (PARTITION BY client_phone ORDER BY date_progress
                      RANGE BETWEEN INTERVAL 28 DAYS PRECEDING AND CURRENT ROW)
)
