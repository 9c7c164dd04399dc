-- uses: visits
-- The clients that get a chance of lapsing, with whether they really did.
SELECT client_phone,
       max(day) FILTER (days_after < 0) AS last_visit,
       count(*) FILTER (days_after < 0) AS visits_90d,
       max(days_after) < 0 AS lapsed
FROM (SELECT *, day - DATE '2025-10-01' AS days_after FROM visits)
WHERE days_after BETWEEN -90 AND 89
GROUP BY client_phone
HAVING visits_90d > 0
