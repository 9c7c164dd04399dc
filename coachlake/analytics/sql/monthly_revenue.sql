-- uses: sales
WITH months AS (
    SELECT country_name, date_trunc('month', date_payment)::DATE AS month, count(*) AS payments,
           count(DISTINCT phone) AS payers, ifnull(sum(net_amount), 0)::DECIMAL(28, 2) AS net_revenue
    FROM sales
    JOIN client_profile ON phone = client_phone
    WHERE date_payment IS NOT NULL
    GROUP BY ALL
)
SELECT this.*,
       (sum(this.net_revenue) OVER (PARTITION BY this.country_name ORDER BY this.month))
           ::DECIMAL(28, 2) AS running_revenue,
       round((((this.net_revenue - before.net_revenue) * 10000000)::HUGEINT
              // nullif(before.net_revenue * 100, 0)::HUGEINT)::BIGINT * 0.001, 2)::DECIMAL(28, 2)
           AS growth_pct
FROM months AS this
LEFT JOIN months AS before
    ON before.country_name IS NOT DISTINCT FROM this.country_name
   AND before.month + INTERVAL 1 MONTH = this.month
