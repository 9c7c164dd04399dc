-- uses: session_facts
SELECT type_session,
       count(*) AS total_sessions,
       count(*) FILTER (status = 'Completed') AS completed_sessions,
       round(((sum(duration) * 1000)::BIGINT // count(duration)) * 0.001, 2)::DECIMAL(18, 2)
           AS avg_duration_min,
       round(((sum(price_per_session) * 1000)::BIGINT // count(price_per_session)) * 0.001, 2)
           ::DECIMAL(18, 2) AS avg_price_per_session,
       sum(if(status = 'Completed', price_per_session, 0))::DECIMAL(28, 2) AS total_realized_revenue
FROM session_facts
GROUP BY type_session
ORDER BY total_realized_revenue DESC NULLS FIRST
