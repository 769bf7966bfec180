WITH high AS (
    SELECT id_persona,
           (SELECT arg_max(other.monto, other.line_no) FROM @job_records other
            WHERE other.id_persona = job.id_persona AND other.cuit_empleador = job.cuit_empleador
              AND @period(other.periodo_base) = @period(job.periodo_base)
              AND other.monto IS NOT NULL) AS final_monto
    FROM @job_records job
    WHERE monto > 70981 AND id_persona IN (SELECT id_persona FROM datos)
)
SELECT id_persona, count(*) FILTER (final_monto <= 70981) AS n_corrected,
       count(*) - n_corrected AS n_standing
FROM high
GROUP BY id_persona
HAVING n_corrected > 0
