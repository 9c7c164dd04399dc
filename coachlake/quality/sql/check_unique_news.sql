-- uses: checked_writes
SELECT trainer_id, title, date_news, count(*) AS row_count, count(news_id) AS stored_rows
FROM (
    SELECT trainer_id, title, date_news, news_id FROM news
    UNION ALL
    SELECT trainer_id, fields ->> 'title', try_cast(fields ->> 'date_news' AS TIMESTAMP), NULL
    FROM checked_writes
    WHERE verb = 'insert' AND table_name = 'news' AND fault IS DISTINCT FROM 'bad_value'
)
WHERE trainer_id IS NOT NULL AND title IS NOT NULL AND date_news IS NOT NULL
GROUP BY ALL
HAVING count(*) > 1
