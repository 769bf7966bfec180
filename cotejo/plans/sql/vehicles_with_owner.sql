SELECT id_persona, dominio, fecha_titu_desde, deno, cuit, grado_confiab
FROM padron_automotores
JOIN (SELECT DISTINCT ON (id_persona) * FROM datos ORDER BY grado_confiab, deno, cuit) owners
    USING (id_persona)
