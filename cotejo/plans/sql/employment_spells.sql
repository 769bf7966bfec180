WITH months AS (
    SELECT id_persona, cuit_empleador, @period(periodo_base) AS periodo, max(monto) AS monto
    FROM @job_records
    WHERE id_persona IS NOT NULL AND cuit_empleador IS NOT NULL AND periodo IS NOT NULL
    GROUP BY 1, 2, 3
), marked AS (
    SELECT *, strftime(strptime(periodo, '%Y%m') - INTERVAL 1 MONTH, '%Y%m') IS DISTINCT FROM
              lag(periodo) OVER (PARTITION BY id_persona, cuit_empleador ORDER BY periodo) AS begins
    FROM months
), assigned AS (
    SELECT *, max(if(begins, periodo, NULL))
              OVER (PARTITION BY id_persona, cuit_empleador ORDER BY periodo) AS first_period
    FROM marked
)
SELECT id_persona, cuit_empleador, first_period, max(periodo) AS last_period, count(*) AS n_months,
       count(*) FILTER (monto > 70981) AS n_months_over_limit
FROM assigned
GROUP BY 1, 2, 3
