SELECT package_id, client_phone,
       count(*) FILTER (status = 'Completed') AS used_sessions,
       count(*) FILTER (status = 'Planned') AS planned_sessions,
       greatest(size - used_sessions, 0) AS remaining_sessions,
       greatest(used_sessions - size, 0) AS overdrawn_sessions,
       (remaining_sessions * round(((price_package * 1000)::BIGINT // nullif(size, 0)) * 0.001, 2))
           ::DECIMAL(28, 2) AS unused_value,
       (valid < DATE '2026-01-01') IS TRUE AS expired
FROM (SELECT *, greatest(ifnull(number_sessions, 0), 0) AS size FROM training_package)
LEFT JOIN training_session USING (package_id)
GROUP BY package_id, client_phone, size, price_package, valid
