SELECT provincia, localidad, sexo, count(DISTINCT r.id_persona) AS efectores,
       count(DISTINCT COLUMNS('^in_(.*)')) AS '\1'
FROM @roster_listings r LEFT JOIN datos USING (id_persona)
GROUP BY provincia, localidad, sexo
