SELECT line_no, id_persona, periodo_base, @number(monto) AS monto
FROM beneficios
WHERE tabla = 'JUBILACIONES_PENSIONES'
