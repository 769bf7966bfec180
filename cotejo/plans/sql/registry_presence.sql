SELECT DISTINCT id_persona, COLUMNS('^in_(.*)') IS NOT NULL AS '\1',
       EXISTS (FROM datos o WHERE o.id_persona = r.id_persona) AS datos,
       EXISTS (FROM inmuebles o WHERE o.id_persona = r.id_persona) AS inmuebles,
       EXISTS (FROM padron_automotores o WHERE o.id_persona = r.id_persona) AS automotores
FROM @roster_listings r
WHERE id_persona IS NOT NULL
