WITH present AS (
    SELECT DISTINCT registry, id_persona, periodo, strptime(periodo, '%Y%m') AS start
    FROM @payment_records
    WHERE periodo IS NOT NULL AND id_persona IN (SELECT id_persona FROM b00)
)
SELECT p.registry, p.periodo, count(*) AS n_members,
       count(*) - count(earlier.start) AS n_entered, count(*) - count(later.start) AS n_leaving
FROM present p
LEFT JOIN present earlier ON earlier.registry = p.registry AND earlier.id_persona = p.id_persona
    AND earlier.start = p.start - INTERVAL 1 MONTH
LEFT JOIN present later ON later.registry = p.registry AND later.id_persona = p.id_persona
    AND later.start = p.start + INTERVAL 1 MONTH
GROUP BY p.registry, p.periodo
