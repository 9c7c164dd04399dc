SELECT progress_id, piece_no::INTEGER AS piece_no, client_phone, lower(found.part) AS body_part,
       round(try_cast(replace(found.number, ',', '.') AS DECIMAL(9, 2))
             * if(lower(found.unit) = 'in', 2.54, 1), 2)::DECIMAL(18, 2) AS size_cm
FROM (
    SELECT *, regexp_extract(piece,
               '^ *([A-Za-z]+) *:? *([0-9]{1,3}(?:[.,][0-9]{1,2})?) *([cC][mM]|[iI][nN]) *$',
               ['part', 'number', 'unit']) AS found
    FROM (
        SELECT progress_id, client_phone, unnest(pieces) AS piece,
               generate_subscripts(pieces, 1) AS piece_no
        FROM (SELECT *, string_split(measurements_client, ';') AS pieces FROM progress)
    )
)
WHERE found.part <> ''
