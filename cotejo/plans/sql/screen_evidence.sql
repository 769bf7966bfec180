WITH evidence AS (
    SELECT id_persona, 'inmuebles' AS rule_name, periodo_base, NULL::DOUBLE AS monto FROM inmuebles
    UNION ALL
    SELECT id_persona, 'muebles', periodo_base, NULL FROM padron_automotores
    WHERE dominio IS NOT NULL
    UNION ALL
    SELECT id_persona, 'servicio_domestico', periodo_base, NULL FROM @job_records WHERE source = 105
    UNION ALL
    SELECT id_persona, 'dependiente', periodo_base, monto FROM @job_records WHERE monto > 70981
    UNION ALL
    SELECT id_persona, 'juridicas', periodo_base, NULL FROM personas_juridicas
    UNION ALL
    SELECT id_persona, 'jub_pen', periodo_base, monto FROM @pension_records WHERE monto > 70981
    UNION ALL
    SELECT id_persona, 'fallecido', NULL, NULL FROM fallecidos
)
SELECT id_persona, rule_name, count(*) AS n_records, min(@period(periodo_base)) AS first_period,
       max(@period(periodo_base)) AS last_period, max(monto) AS max_monto
FROM evidence JOIN @broken_rules r USING (id_persona, rule_name)
GROUP BY id_persona, rule_name
