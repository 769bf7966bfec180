SELECT 'EMPLEO_DEPENDIENTE' AS registry, line_no, id_persona, cuit_empleador AS payer,
       @period(periodo_base) AS periodo, @finite(monto) AS amount
FROM empleo_dependiente
UNION ALL
SELECT tabla, line_no, id_persona, base, @period(periodo_base), @number(monto)
FROM beneficios
