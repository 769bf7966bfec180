SELECT id_persona, qid, cuit, COLUMNS('^in_(.*)') IS NOT NULL AS '\1' FROM @roster_listings
