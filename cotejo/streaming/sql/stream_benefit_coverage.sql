SELECT prov_actividad AS provincia, tabla, @period(b.periodo_base) AS periodo,
       count(DISTINCT id_persona) AS n_members
FROM beneficios b JOIN b00 USING (id_persona)
WHERE @period(b.periodo_base) IS NOT NULL
GROUP BY 1, 2, 3
