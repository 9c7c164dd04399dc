-- uses: weighings
SELECT * REPLACE (if(abs(trend_kg_per_week) < 1e-9, 0, trend_kg_per_week) AS trend_kg_per_week)
FROM (
    SELECT client_phone, count(*) AS weighings,
           min(date_progress) AS first_at,
           first(weight_client ORDER BY date_progress, progress_id) AS first_weight,
           max(date_progress) AS last_at,
           last(weight_client ORDER BY date_progress, progress_id) AS last_weight,
           (last_weight - first_weight)::DECIMAL(18, 2) AS weight_change,
           if(first_at < last_at, regr_slope(weight_client, weeks), NULL) AS trend_kg_per_week
    FROM (
        SELECT *, (epoch_us(date_progress) - min(epoch_us(date_progress))
                      OVER (PARTITION BY client_phone)) / 604800000000 AS weeks
        FROM weighings
    )
    GROUP BY client_phone
)
