WITH records AS (
    SELECT id_persona, 'EMPLEO_DEPENDIENTE' AS registry, @period(periodo_base) AS periodo,
           @finite(monto) AS amount
    FROM (SELECT DISTINCT * EXCLUDE (line_no) FROM empleo_dependiente)
    UNION ALL
    SELECT id_persona, tabla, @period(periodo_base), @number(monto)
    FROM (SELECT DISTINCT * EXCLUDE (line_no) FROM beneficios)
), deaths AS (
    SELECT id_persona, min(@date(ffall)) AS death_date FROM fallecidos GROUP BY id_persona
)
SELECT id_persona, registry, death_date, count(*) AS n_records, count(DISTINCT periodo) AS n_months,
       max(periodo) AS last_period, coalesce(sum(amount), 0) AS total_monto
FROM records JOIN deaths USING (id_persona)
WHERE periodo > strftime(death_date, '%Y%m')
GROUP BY 1, 2, 3
