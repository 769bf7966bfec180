WITH payrolls AS (
    SELECT prov_actividad AS provincia, cuit_empleador, count(DISTINCT id_persona) AS n_members,
           count(DISTINCT id_persona) FILTER (job.monto > 70981) AS n_over_limit
    FROM b00 JOIN @job_records job USING (id_persona)
    WHERE cuit_empleador IS NOT NULL
    GROUP BY 1, 2
), usual_names AS (
    SELECT cuit_empleador, deno_empleador FROM empleo_dependiente
    WHERE deno_empleador IS NOT NULL
    GROUP BY 1, 2
    QUALIFY row_number()
        OVER (PARTITION BY cuit_empleador ORDER BY count(*) DESC, deno_empleador) = 1
)
SELECT provincia,
       row_number() OVER (PARTITION BY provincia ORDER BY n_members DESC, cuit_empleador)::INTEGER
           AS employer_rank,
       cuit_empleador, deno_empleador, n_members, n_over_limit
FROM payrolls LEFT JOIN usual_names USING (cuit_empleador)
QUALIFY employer_rank <= 5
