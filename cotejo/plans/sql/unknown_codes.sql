WITH used(table_name, column_name, tabla, codigo, id_persona) AS (
    SELECT 'empleo_dependiente', 'base', 'TCA_100', base, id_persona FROM empleo_dependiente
    UNION ALL SELECT 'beneficios', 'base', 'TCA_100', base, id_persona FROM beneficios
    UNION ALL SELECT 'fallecidos', 'base', 'TCA_100', base, id_persona FROM fallecidos
    UNION ALL SELECT 'inmuebles', 'base', 'TCA_100', base, id_persona FROM inmuebles
    UNION ALL SELECT 'padron_automotores', 'base', 'TCA_100', base, id_persona
              FROM padron_automotores
    UNION ALL SELECT 'personas_juridicas', 'base', 'TCA_100', base, id_persona
              FROM personas_juridicas
    UNION ALL SELECT 'inmuebles', 'provincia', 'TCA_200', provincia, id_persona FROM inmuebles
    UNION ALL SELECT 'padron_automotores', 'provincia', 'TCA_200', provincia, id_persona
              FROM padron_automotores
    UNION ALL SELECT 'personas_juridicas', 'provincia', 'TCA_200', provincia, id_persona
              FROM personas_juridicas
    UNION ALL SELECT 'beneficios', 'tipo_prestacion', 'TCA_5249', tipo_prestacion, id_persona
              FROM beneficios
)
SELECT table_name, column_name, codigo, count(*) AS n_rows, count(DISTINCT id_persona) AS n_people
FROM used ANTI JOIN tca USING (tabla, codigo)
WHERE codigo IS NOT NULL
GROUP BY 1, 2, 3
