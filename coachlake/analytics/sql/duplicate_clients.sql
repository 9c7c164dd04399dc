WITH RECURSIVE traits AS (
    SELECT phone, age, country_name,
           nullif(ltrim(regexp_replace(phone, '[^0-9]', '', 'g'), '0'), '') AS digits,
           nullif(trim(lower(first_name_client), ' '), '') AS first_name,
           nullif(trim(lower(last_name_client), ' '), '') AS last_name
    FROM client_profile
), links AS (
    FROM (
        SELECT a.phone AS here, b.phone AS there FROM traits a JOIN traits b USING (digits)
        UNION ALL
        SELECT a.phone, b.phone
        FROM traits a JOIN traits b USING (first_name, last_name, age, country_name)
    )
), reached(phone, origin) AS (
    SELECT phone, phone FROM client_profile
    UNION
    SELECT there, origin FROM reached JOIN links ON here = phone WHERE origin < there
)
SELECT phone, min(origin) AS canonical_phone, count(*) OVER (PARTITION BY min(origin)) AS accounts
FROM reached
GROUP BY phone
QUALIFY accounts > 1
