SELECT 'EMPLEO_DEPENDIENTE' AS registry, line_no, id_persona, periodo_base, monto
FROM @job_records WHERE monto > 70981
UNION ALL
SELECT 'JUBILACIONES_PENSIONES', * FROM @pension_records WHERE monto > 70981
