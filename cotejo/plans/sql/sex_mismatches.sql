SELECT DISTINCT id_persona, @fold(sexo_origen) AS declared,
       CASE @integer(datos.sexo) WHEN 1 THEN 'M' WHEN 2 THEN 'F' END AS registered
FROM b00 JOIN datos USING (id_persona)
WHERE declared || registered IN ('MF', 'FM')
