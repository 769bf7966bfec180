SELECT line_no, id_persona, periodo_base, cuit_empleador, @integer(base) AS source,
       CASE WHEN NOT isnan(monto) THEN monto END AS monto
FROM empleo_dependiente
