SELECT line_no, id_persona, tbene, base, periodo_base, ley_aplicada, @number(b.monto) AS monto,
       desc_bene
FROM beneficios b
WHERE tabla = 'JUBILACIONES_PENSIONES'
QUALIFY row_number() OVER (PARTITION BY id_persona ORDER BY line_no) = 1
