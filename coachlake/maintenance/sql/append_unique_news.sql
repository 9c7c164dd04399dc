-- uses: checked_writes, largest_keys
WITH posts AS (
    SELECT request_id, turn, fault, largest, trainer_id, fields ->> 'title' AS title,
           try_cast(fields ->> 'date_news' AS TIMESTAMP) AS date_news
    FROM checked_writes
    JOIN largest_keys USING (table_name)
    WHERE verb = 'insert' AND table_name = 'news'
), claims AS (
    SELECT trainer_id, title, date_news, 0 AS turn FROM news
    UNION ALL SELECT trainer_id, title, date_news, turn FROM posts WHERE fault IS NULL
), decided AS (
    SELECT *, coalesce(fault, if(EXISTS (
        FROM claims
        WHERE claims.trainer_id = posts.trainer_id AND claims.title = posts.title
          AND claims.date_news = posts.date_news AND claims.turn < posts.turn
    ), 'duplicate', 'appended')) AS outcome
    FROM posts
)
SELECT request_id, outcome,
       CASE WHEN outcome = 'appended'
            THEN largest + row_number() OVER (PARTITION BY outcome ORDER BY turn) END AS news_id
FROM decided
