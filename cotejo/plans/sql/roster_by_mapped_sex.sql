SELECT prov_actividad AS provincia, localidad,
       CASE @integer(datos.sexo) WHEN 1 THEN 'M' WHEN 2 THEN 'F' END AS sexo,
       count(DISTINCT b00.id_persona) AS efectores
FROM b00 LEFT JOIN datos USING (id_persona)
WHERE b00.id_persona IS NOT NULL
GROUP BY 1, 2, 3
