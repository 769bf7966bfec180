WITH members AS (
    SELECT id_persona, bool_or(cuit IN (SELECT cuit FROM cuits)) IS TRUE AS is_active
    FROM b00 WHERE id_persona IS NOT NULL GROUP BY id_persona
)
SELECT m.id_persona,
       CASE WHEN count(rule_name) > 0 THEN 'flagged'
            WHEN m.id_persona IN (SELECT id_persona FROM datos) THEN 'clear'
            ELSE 'unchecked' END AS verdict,
       count(rule_name)::INTEGER AS n_rules,
       coalesce(string_agg(rule_name, ',' ORDER BY rule_no), '') AS reasons,
       is_active
FROM members m LEFT JOIN @broken_rules r USING (id_persona)
GROUP BY m.id_persona, is_active
