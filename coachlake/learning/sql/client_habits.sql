-- uses: visits
-- The traits by which clients are segmented.
SELECT client_phone, count(*) AS visits, max(day) - min(day) AS span_days,
       avg(hour(start_at)) AS avg_start_hour
FROM visits
GROUP BY client_phone
