-- uses: session_locations
SELECT place_type,
       count(*) AS total_sessions,
       round((total_sessions * 100000 // (SELECT count(*) FROM session_locations)) * 0.001, 2)
           ::DECIMAL(18, 2) AS percent_sessions
FROM session_locations
GROUP BY place_type
ORDER BY percent_sessions DESC
