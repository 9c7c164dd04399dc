-- uses: stored_links, requested_links, parent_keys
SELECT table_name, column_name, parent_key AS missing_key,
       count(row_key) AS stored_rows, count(request_id) AS request_rows
FROM (FROM stored_links UNION ALL BY NAME FROM requested_links)
ANTI JOIN parent_keys USING (parent, parent_key)
GROUP BY ALL
