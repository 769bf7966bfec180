WITH broken AS (
    SELECT id_persona, 'inmuebles' AS rule_name FROM inmuebles
    WHERE (fecha_inscripcion > DATE '2022-06-30') IS NOT TRUE
    GROUP BY id_persona HAVING count(*) > 1
    UNION
    SELECT id_persona, 'muebles' FROM padron_automotores
    WHERE (@date(fecha_titu_desde) > DATE '2022-06-30') IS NOT TRUE
    GROUP BY id_persona HAVING count(DISTINCT dominio) > 2
    UNION
    SELECT id_persona, 'servicio_domestico' FROM @job_records
    WHERE @period(periodo_base) = '202206' AND source = 105
    UNION
    SELECT id_persona, 'dependiente' FROM @job_records
    WHERE @period(periodo_base) = '202206' AND monto > 70981
    UNION
    SELECT id_persona, 'jub_pen' FROM @pension_records
    WHERE @period(periodo_base) = '202206' AND monto > 70981
    UNION
    SELECT id_persona, 'juridicas' FROM personas_juridicas
    WHERE (@date(fecha_ingreso) > DATE '2022-06-30') IS NOT TRUE
      AND (@date(fecha_egreso) > DATE '2022-06-30') IS NOT FALSE
    UNION
    SELECT id_persona, 'fallecido' FROM fallecidos
    WHERE (@date(ffall) > DATE '2022-06-30') IS NOT TRUE
)
SELECT * FROM broken WHERE id_persona IN (SELECT id_persona FROM datos)
