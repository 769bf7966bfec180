SELECT id_persona, qid, @fold(full_name) AS name, fnac_orig, @integer(digits) AS document
FROM (
    SELECT *, concat_ws(' ', apellido_orig, nombre_orig) AS full_name,
           replace(ndoc_orig, '.', '') AS digits
    FROM b00
)
