SELECT id_persona, cuit_empleador, periodo_base, line_no, base, monto,
       count(*) OVER job_month AS n_versions
FROM empleo_dependiente
WHERE id_persona IS NOT NULL AND cuit_empleador IS NOT NULL AND @period(periodo_base) IS NOT NULL
WINDOW job_month AS (PARTITION BY id_persona, cuit_empleador, periodo_base)
QUALIFY line_no = max(line_no) OVER job_month
