SELECT @fold(r.provincia) AS provincia, @fold(r.localidad) AS localidad,
       count(DISTINCT r.localidad) AS n_spellings, count(DISTINCT id_persona) AS efectores,
       count(DISTINCT COLUMNS('^in_(.*)')) AS '\1'
FROM @roster_listings r
WHERE id_persona IS NOT NULL
GROUP BY 1, 2
