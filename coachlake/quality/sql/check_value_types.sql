-- uses: requests, request_keys
SELECT request_id, table_name, 'payload' AS column_name, payload AS raw_value
FROM requests
WHERE verb IN ('insert', 'update') AND fields IS NULL
  AND request_id IN (SELECT request_id FROM request_keys WHERE known)
UNION ALL
SELECT request_id, table_name, column_name, fields ->> column_name AS raw_value
FROM requests
JOIN (VALUES
    ('client_profile', 'age', 'integer', 32768),
    ('schedule_trainer', 'day', 'date', NULL),
    ('schedule_trainer', 'start_at', 'time', NULL),
    ('schedule_trainer', 'finish_at', 'time', NULL),
    ('schedule_trainer', 'is_available', 'boolean', NULL),
    ('training_package', 'number_sessions', 'integer', 2147483648),
    ('training_package', 'price_package', 'decimal', 9999999999.995),
    ('training_package', 'valid', 'date', NULL),
    ('training_session', 'duration', 'decimal', 99999.995),
    ('discount', 'discount_value', 'decimal', 999.995),
    ('discount', 'valid_from', 'date', NULL),
    ('discount', 'valid_to', 'date', NULL),
    ('payment', 'date_payment', 'time', NULL),
    ('progress', 'date_progress', 'time', NULL),
    ('progress', 'weight_client', 'decimal', 999.995),
    ('review', 'rating', 'decimal', 99.95),
    ('review', 'created_at', 'time', NULL),
    ('news', 'date_news', 'time', NULL)
) AS typed(table_name, column_name, kind, too_large) USING (table_name)
WHERE verb IN ('insert', 'update') AND raw_value IS NOT NULL AND CASE kind
    WHEN 'boolean' THEN raw_value IN ('true', 'false')
    WHEN 'integer' THEN regexp_full_match(raw_value, '-?[0-9]+')
        AND try_cast(raw_value AS BIGINT) BETWEEN -too_large AND too_large - 1
    WHEN 'decimal' THEN regexp_full_match(raw_value, '-?[0-9]+(\.[0-9]+)?')
        AND try_cast(regexp_extract(raw_value, '[0-9]+(\.[0-9]{1,3})?') AS DECIMAL(30, 3)) < too_large
    WHEN 'date' THEN raw_value >= '0001'
        AND strftime(try_strptime(raw_value, '%Y-%m-%d'), '%Y-%m-%d') = raw_value
    WHEN 'time' THEN raw_value >= '0001'
        AND strftime(try_strptime(raw_value, '%Y-%m-%d %H:%M:%S'), '%Y-%m-%d %H:%M:%S') = raw_value
    END IS NOT TRUE
