WITH other AS (
    SELECT id_persona FROM @broken_rules WHERE rule_name NOT IN ('dependiente', 'jub_pen')
), amounts AS (
    SELECT * FROM (
        SELECT id_persona, monto, true AS is_job FROM @job_records
        UNION ALL SELECT id_persona, monto, false FROM @pension_records
    ) WHERE id_persona IN (SELECT id_persona FROM datos)
), counts AS (
    SELECT income_limit::BIGINT AS income_limit,
           count(DISTINCT id_persona) FILTER (is_job) AS n_job,
           count(DISTINCT id_persona) FILTER (NOT is_job) AS n_pension,
           count(DISTINCT id_persona) FILTER (id_persona NOT IN (FROM other)) AS n_income_only
    FROM unnest([30000, 45000, 60000, 70981, 85000, 100000, 150000]) limits(income_limit)
    LEFT JOIN amounts ON monto > income_limit
    GROUP BY income_limit
)
SELECT income_limit, n_job, n_pension,
       n_income_only + (SELECT count(DISTINCT id_persona) FROM other) AS n_flagged, n_income_only
FROM counts
