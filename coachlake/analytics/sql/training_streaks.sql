-- uses: visits
SELECT client_phone, min(week) AS first_week, max(week) AS last_week,
       count(DISTINCT week)::INTEGER AS weeks, count(*) AS visits,
       ((first_week - lag(last_week) OVER (PARTITION BY client_phone ORDER BY first_week)) // 7 - 1)
           ::INTEGER AS break_weeks
FROM (
    SELECT client_phone, date_trunc('week', day)::DATE AS week,
           week - 7 * (dense_rank() OVER (PARTITION BY client_phone ORDER BY week))::INTEGER AS streak
    FROM visits
)
GROUP BY client_phone, streak
