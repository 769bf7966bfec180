WITH broken AS (
    SELECT id_persona, 1 AS rule_no, 'inmuebles' AS rule_name FROM @multi_property_owners
    UNION SELECT id_persona, 2, 'muebles' FROM @multi_vehicle_owners
    UNION SELECT id_persona, 3, 'servicio_domestico' FROM @job_records WHERE source = 105
    UNION SELECT id_persona, 4, 'dependiente' FROM @job_records WHERE monto > 70981
    UNION SELECT id_persona, 5, 'juridicas' FROM personas_juridicas
    UNION SELECT id_persona, 6, 'jub_pen' FROM @pension_records WHERE monto > 70981
    UNION SELECT id_persona, 7, 'fallecido' FROM fallecidos
)
SELECT * FROM broken WHERE id_persona IN (SELECT id_persona FROM datos)
