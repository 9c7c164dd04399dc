-- uses: checked_writes
SELECT *, NULL::BIGINT AS request_id FROM review
UNION ALL
SELECT client_phone, try_cast(fields ->> 'rating' AS DECIMAL(3, 1)), fields ->> 'text_review',
       fields ->> 'photo_review', try_cast(fields ->> 'created_at' AS TIMESTAMP), request_id
FROM checked_writes
ANTI JOIN review USING (client_phone)
WHERE verb = 'insert' AND table_name = 'review' AND fault IS NULL
QUALIFY turn = min(turn) OVER (PARTITION BY client_phone)
