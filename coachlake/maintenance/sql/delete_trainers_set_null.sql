-- uses: allowed_deletes
SELECT client_profile.* REPLACE (if(parent IS NULL, trainer_id, NULL) AS trainer_id),
       parent IS NOT NULL AS detached
FROM client_profile
LEFT JOIN (FROM allowed_deletes WHERE parent = 'trainer') ON parent_key = trainer_id::VARCHAR
