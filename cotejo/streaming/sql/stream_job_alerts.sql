SELECT id_persona, rule_name, count(*) OVER alert AS n_records, line_no AS first_line_no,
       periodo_base
FROM (
    SELECT *, 'servicio_domestico' AS rule_name FROM @job_records WHERE source = 105
    UNION ALL SELECT *, 'dependiente' FROM @job_records WHERE monto > 70981
)
WHERE id_persona IN (SELECT id_persona FROM b00)
WINDOW alert AS (PARTITION BY id_persona, rule_name)
QUALIFY line_no = min(line_no) OVER alert
