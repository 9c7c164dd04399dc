-- Each request once, with its payload as `fields` if that is readable.
SELECT DISTINCT *,
       CASE WHEN json_valid(payload) AND regexp_matches(payload, '^\s*\{')
                 AND NOT regexp_matches(payload, ',\s*\}\s*$') THEN payload END AS fields
FROM write_request
