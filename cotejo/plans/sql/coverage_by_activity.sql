SELECT cod_actividad, count(DISTINCT id_persona) AS efectores,
       count(DISTINCT COLUMNS('^in_(.*)')) AS '\1'
FROM @roster_listings
GROUP BY cod_actividad
