WITH requested AS (
    SELECT table_name,
           CASE table_name WHEN 'schedule_client' THEN slot_id WHEN 'discount' THEN discount_id
                ELSE package_id END AS row_id,
           count(DISTINCT request_id) AS requests
    FROM write_request
    WHERE verb = 'delete' AND table_name IN ('schedule_client', 'training_package', 'discount')
    GROUP BY ALL
), present(table_name, row_id, referrers) AS (
    SELECT 'schedule_client', slot_id,
           (SELECT count(*) FROM training_session s WHERE s.slot_id = b.slot_id)
    FROM schedule_client b
    UNION ALL
    SELECT 'training_package', package_id,
           (SELECT count(*) FROM training_session s WHERE s.package_id = k.package_id)
           + (SELECT count(*) FROM payment p WHERE p.package_id = k.package_id)
    FROM training_package k
    UNION ALL
    SELECT 'discount', discount_id,
           (SELECT count(*) FROM payment p WHERE p.discount_id = d.discount_id)
    FROM discount d
)
SELECT table_name, row_id, requests, coalesce(referrers, 0) AS blocking_rows,
       CASE WHEN referrers = 0 THEN 'deleted' WHEN referrers > 0 THEN 'blocked' ELSE 'no_row' END
           AS outcome,
       (SELECT count(*) FROM present p WHERE p.table_name = requested.table_name)
       - count(*) FILTER (referrers = 0) OVER (PARTITION BY table_name) AS rows_left
FROM requested LEFT JOIN present USING (table_name, row_id)
