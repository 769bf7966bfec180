SELECT * FROM fallecidos ORDER BY id_persona
