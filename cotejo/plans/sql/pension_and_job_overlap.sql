WITH records AS @payment_records
SELECT id_persona, count(DISTINCT periodo) AS n_months, min(periodo) AS first_period,
       max(periodo) AS last_period, max(job.amount) AS max_job_monto
FROM records job JOIN records pension USING (id_persona, periodo)
WHERE job.registry = 'EMPLEO_DEPENDIENTE' AND pension.registry = 'PNC'
GROUP BY id_persona
