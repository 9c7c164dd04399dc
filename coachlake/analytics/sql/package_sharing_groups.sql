WITH RECURSIVE shared AS (
    SELECT booking.client_phone AS a, package.client_phone AS b
    FROM training_session AS session
    JOIN schedule_client AS booking USING (slot_id)
    JOIN training_package AS package USING (package_id)
    WHERE session.status = 'Completed' AND a <> b
      AND a IN (SELECT phone FROM client_profile) AND b IN (SELECT phone FROM client_profile)
), links AS (
    SELECT DISTINCT unnest([a, b]) AS here, unnest([b, a]) AS there FROM shared
), reached(phone, origin) AS (
    SELECT phone, phone FROM client_profile
    UNION
    SELECT there, origin FROM reached JOIN links ON here = phone WHERE origin < there
)
SELECT phone AS client_phone, min(origin) AS group_phone,
       count(*) OVER (PARTITION BY min(origin)) AS group_size,
       (SELECT count(*) FROM links WHERE here = phone) AS linked_clients
FROM reached
GROUP BY phone
