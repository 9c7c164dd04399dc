SELECT source, month, count(*) AS posts, count(DISTINCT trainer_id) AS trainers,
       ifnull(sum(length(text_news)), 0)::BIGINT AS total_chars,
       first(title ORDER BY same_title DESC, title) AS top_title,
       max(same_title) AS top_title_posts
FROM (
    SELECT *, date_trunc('month', date_news)::DATE AS month,
           count(title) OVER (PARTITION BY source, month, title) AS same_title
    FROM news
)
GROUP BY source, month
