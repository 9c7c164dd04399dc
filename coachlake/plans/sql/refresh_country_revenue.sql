-- uses: revenue_by_country, merge_payment_updates
WITH corrected AS (
    SELECT country_name, count(DISTINCT phone) AS unique_payers, count(*) AS payments_count,
           sum(round(price_package::DECIMAL(24, 2) * (100 - ifnull(discount_value, 0)) * 0.01, 2))
               AS total_revenue
    FROM merge_payment_updates AS merged
    JOIN client_profile ON phone = merged.client_phone
    JOIN training_package USING (package_id)
    LEFT JOIN discount USING (discount_id)
    WHERE status = 'Completed'
    GROUP BY country_name
)
SELECT coalesce(corrected.country_name, opening.country_name) AS country_name,
       ifnull(corrected.unique_payers, 0) AS unique_payers,
       ifnull(corrected.payments_count, 0) AS payments_count,
       corrected.total_revenue::DECIMAL(28, 2) AS total_revenue,
       (ifnull(corrected.total_revenue, 0) - ifnull(opening.total_revenue, 0))::DECIMAL(28, 2)
           AS revenue_change
FROM corrected
FULL JOIN revenue_by_country AS opening
    ON corrected.country_name IS NOT DISTINCT FROM opening.country_name
