-- uses: weighings
SELECT progress_id, client_phone, weight_client,
       quantile_disc(weight_client, 0.5) OVER (PARTITION BY client_phone) AS usual_weight,
       round(weight_client * 0.45359237, 2)::DECIMAL(5, 2) AS weight_kg
FROM weighings
QUALIFY weight_kg BETWEEN usual_weight * 0.85 AND usual_weight * 1.15
