SELECT * FROM (VALUES
    ('client_profile', 'trainer_id', 'trainer'),
    ('schedule_trainer', 'trainer_id', 'trainer'),
    ('news', 'trainer_id', 'trainer'),
    ('schedule_client', 'schedule_id', 'schedule_trainer'),
    ('schedule_client', 'client_phone', 'client_profile'),
    ('training_package', 'client_phone', 'client_profile'),
    ('progress', 'client_phone', 'client_profile'),
    ('review', 'client_phone', 'client_profile'),
    ('training_session', 'slot_id', 'schedule_client'),
    ('training_session', 'schedule_id', 'schedule_trainer'),
    ('training_session', 'package_id', 'training_package'),
    ('payment', 'client_phone', 'client_profile'),
    ('payment', 'package_id', 'training_package'),
    ('payment', 'discount_id', 'discount')
) AS declared(table_name, column_name, parent)
