SELECT *
FROM (
    SELECT 'schedule_trainer', schedule_id, min(schedule_id)
           OVER (PARTITION BY trainer_id, day, start_at, finish_at, location, is_available)
    FROM schedule_trainer
    UNION ALL
    SELECT 'news', news_id, min(news_id)
           OVER (PARTITION BY trainer_id, title, text_news, date_news, source)
    FROM news WHERE date_news IS NOT NULL
    UNION ALL
    SELECT 'progress', progress_id, min(progress_id)
           OVER (PARTITION BY client_phone, date_progress, weight_client, measurements_client)
    FROM progress WHERE date_progress IS NOT NULL
    UNION ALL
    SELECT 'payment', payment_id, min(payment_id)
           OVER (PARTITION BY client_phone, package_id, discount_id, date_payment, method, status)
    FROM payment WHERE date_payment IS NOT NULL
) AS events(table_name, row_id, original_id)
WHERE row_id <> original_id
