-- uses: sales
SELECT country_name,
       (row_number() OVER (PARTITION BY country_name ORDER BY net_revenue DESC, client_phone))::INTEGER
           AS country_rank,
       client_phone, net_revenue,
       round(((net_revenue * 10000000)::HUGEINT
              // nullif(sum(net_revenue * 100) OVER (PARTITION BY country_name), 0)::HUGEINT)::BIGINT
             * 0.001, 2)::DECIMAL(18, 2) AS share_pct
FROM (
    SELECT country_name, client_phone, ifnull(sum(net_amount), 0)::DECIMAL(28, 2) AS net_revenue
    FROM sales
    JOIN client_profile ON phone = client_phone
    GROUP BY ALL
)
QUALIFY country_rank <= 10
