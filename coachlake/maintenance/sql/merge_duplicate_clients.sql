-- uses: duplicate_clients
WITH owned AS (
    SELECT c.*, coalesce(canonical_phone, phone) AS person, r.rating, r.created_at,
           r.client_phone IS NOT NULL AS reviewed,
           (SELECT count(*) FROM schedule_client x WHERE x.client_phone = c.phone) AS bookings,
           (SELECT count(*) FROM training_package x WHERE x.client_phone = c.phone) AS packages,
           (SELECT count(*) FROM payment x WHERE x.client_phone = c.phone) AS payments,
           (SELECT count(*) FROM progress x WHERE x.client_phone = c.phone) AS log_entries
    FROM client_profile c
    LEFT JOIN duplicate_clients USING (phone)
    LEFT JOIN review r ON r.client_phone = c.phone
)
SELECT person AS phone,
       arg_min(trainer_id, owned.phone) AS trainer_id,
       arg_min(country_name, owned.phone) AS country_name,
       arg_min(first_name_client, owned.phone) AS first_name_client,
       arg_min(last_name_client, owned.phone) AS last_name_client,
       arg_min(age, owned.phone) AS age,
       arg_min(gender, owned.phone) AS gender,
       arg_min(notes_client, owned.phone) AS notes_client,
       arg_min(goal, owned.phone) AS goal,
       count(*) AS accounts,
       sum(bookings)::BIGINT AS bookings,
       sum(packages)::BIGINT AS packages,
       sum(payments)::BIGINT AS payments,
       sum(log_entries)::BIGINT AS log_entries,
       first(rating ORDER BY created_at NULLS LAST, owned.phone) FILTER (reviewed) AS rating
FROM owned
GROUP BY person
