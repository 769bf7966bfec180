SELECT CASE grouping(provincia, localidad)
           WHEN 0 THEN 'locality' WHEN 1 THEN 'province' ELSE 'national' END AS area_level,
       provincia, localidad, count(DISTINCT id_persona) AS efectores,
       count(DISTINCT COLUMNS('^in_(.*)')) AS '\1'
FROM @roster_listings
WHERE id_persona IS NOT NULL
GROUP BY ROLLUP (provincia, localidad)
