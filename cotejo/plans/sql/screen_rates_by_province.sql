WITH screened AS (
    SELECT prov_actividad AS provincia, id_persona,
           unnest(['inmuebles', 'muebles', 'servicio_domestico', 'dependiente', 'juridicas',
                   'jub_pen', 'fallecido', 'any']) AS rule_name
    FROM b00 WHERE id_persona IN (SELECT id_persona FROM datos)
)
SELECT provincia, s.rule_name, count(DISTINCT s.id_persona) AS n_screened,
       count(DISTINCT r.id_persona) AS n_flagged, n_flagged / n_screened AS rate
FROM screened s
LEFT JOIN @broken_rules r ON r.id_persona = s.id_persona AND s.rule_name IN (r.rule_name, 'any')
GROUP BY provincia, s.rule_name
