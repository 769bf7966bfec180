WITH homes AS (
    SELECT id_persona, @fold(prov_orig) AS provincia, @fold(b00.localidad) AS localidad,
           @fold(b00.calle) AS calle, @integer(b00.numero) AS numero,
           @fold(apellido_orig) AS surname
    FROM b00
)
SELECT provincia, localidad, calle, numero, count(DISTINCT id_persona) AS n_members,
       count(DISTINCT surname) AS n_surnames
FROM homes
WHERE COLUMNS(* EXCLUDE (surname)) IS NOT NULL
GROUP BY 1, 2, 3, 4
HAVING n_members >= 3
