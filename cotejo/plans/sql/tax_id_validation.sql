SELECT DISTINCT id_persona, cuit, ndoc,
       CASE WHEN coalesce(cuit, 0) = 0 THEN 'missing'
            WHEN cuit < 0 OR length(cuit::VARCHAR) <> 11 THEN 'bad_length'
            WHEN fmod(list_dot_product(string_split(cuit::VARCHAR, '')::DOUBLE[],
                                       [5, 4, 3, 2, 7, 6, 5, 4, 3, 2, 1]), 11) <> 0
                THEN 'bad_check_digit'
            WHEN ndoc > 0 AND ndoc <> substr(cuit::VARCHAR, 3, 8)::BIGINT THEN 'document_mismatch'
       END AS problem
FROM datos
WHERE problem IS NOT NULL
