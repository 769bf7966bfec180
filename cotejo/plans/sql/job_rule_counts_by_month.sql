SELECT @period(periodo_base) AS periodo, count(*) AS n_records,
       count(*) FILTER (source = 105) AS n_domestic_service,
       count(*) FILTER (monto > 70981) AS n_over_limit,
       count(*) - count(monto) AS n_without_amount
FROM @job_records
GROUP BY 1
