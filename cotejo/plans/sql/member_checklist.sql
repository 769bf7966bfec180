SELECT DISTINCT id_persona, if(COLUMNS('^in_(.*)') IS NULL, 'No', 'Si') AS '\1'
FROM @roster_listings
WHERE id_persona IS NOT NULL
