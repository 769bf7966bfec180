SELECT * FROM empleo_dependiente WHERE id_persona IN (SELECT id_persona FROM b00)
