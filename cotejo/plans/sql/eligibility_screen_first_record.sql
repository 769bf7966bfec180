WITH first_job AS (
    SELECT * FROM @job_records
    QUALIFY row_number() OVER (PARTITION BY id_persona ORDER BY line_no) = 1
), first_pension AS (
    SELECT * FROM @pension_records
    QUALIFY row_number() OVER (PARTITION BY id_persona ORDER BY line_no) = 1
), labelled AS (
    SELECT d.id_persona, cuit, ndoc, deno, sexo, fnac, grado_confiab,
           if(d.id_persona IN (SELECT id_persona FROM inmuebles), 'Si', 'No') AS inmuebles,
           if(d.id_persona IN (SELECT id_persona FROM padron_automotores), 'Si', 'No') AS muebles,
           if(first_job.source = 105, 'Si', 'No') AS servicio_domestico,
           if(first_job.monto > 70981, 'Si', 'No') AS dependiente,
           if(d.id_persona IN (SELECT id_persona FROM personas_juridicas), 'Si', 'No') AS juridicas,
           if(first_pension.monto > 70981, 'Si', 'No') AS jub_pen,
           if(d.id_persona IN (SELECT id_persona FROM fallecidos), 'Si', 'No') AS fallecido
    FROM datos d
    LEFT JOIN first_job USING (id_persona)
    LEFT JOIN first_pension USING (id_persona)
)
SELECT * FROM labelled
WHERE 'Si' IN (inmuebles, muebles, servicio_domestico, dependiente, juridicas, jub_pen, fallecido)
