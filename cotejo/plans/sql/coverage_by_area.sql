WITH areas AS @area_groups
SELECT * REPLACE (if(@integer(sexo) = 1, 'M', 'F') AS sexo) FROM areas
UNION ALL
SELECT 'TOTAL', NULL, NULL,
       coalesce(sum(COLUMNS(* EXCLUDE (provincia, localidad, sexo))), 0)::BIGINT
FROM areas
