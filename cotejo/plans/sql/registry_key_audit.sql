WITH records AS (
    SELECT 'b00' AS table_name, id_persona, to_json(t) AS content FROM b00 t
    UNION ALL SELECT 'datos', id_persona, to_json(t) FROM datos t
    UNION ALL SELECT 'empleo_dependiente', id_persona, to_json(t)
              FROM (SELECT * EXCLUDE (line_no) FROM empleo_dependiente) t
    UNION ALL SELECT 'beneficios', id_persona, to_json(t)
              FROM (SELECT * EXCLUDE (line_no) FROM beneficios) t
    UNION ALL SELECT 'personas_juridicas', id_persona, to_json(t) FROM personas_juridicas t
    UNION ALL SELECT 'fallecidos', id_persona, to_json(t) FROM fallecidos t
    UNION ALL SELECT 'padron_automotores', id_persona, to_json(t) FROM padron_automotores t
    UNION ALL SELECT 'inmuebles', id_persona, to_json(t) FROM inmuebles t
), weighed AS (
    SELECT *, count(id_persona) OVER (PARTITION BY table_name, id_persona) AS weight FROM records
)
SELECT table_name, count(content) AS n_rows, count(content) - count(id_persona) AS n_null_key,
       count(content) - count(DISTINCT content) AS n_repeated,
       count(DISTINCT id_persona) AS n_people,
       count(DISTINCT id_persona)
           FILTER ((id_persona IN (SELECT id_persona FROM b00)) IS NOT TRUE) AS n_not_on_roster,
       count(DISTINCT id_persona)
           FILTER ((id_persona IN (SELECT id_persona FROM datos)) IS NOT TRUE)
           AS n_without_identity,
       coalesce(max(weight), 0) AS max_rows_per_person
FROM unnest(['b00', 'datos', 'empleo_dependiente', 'beneficios', 'personas_juridicas', 'fallecidos',
             'padron_automotores', 'inmuebles']) tables(table_name)
LEFT JOIN weighed USING (table_name)
GROUP BY table_name
