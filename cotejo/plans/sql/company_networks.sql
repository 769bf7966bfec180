WITH RECURSIVE ties AS (
    SELECT DISTINCT id_persona, regexp_replace(cuit_soc, '[^0-9]', '', 'g') AS company
    FROM personas_juridicas
    WHERE id_persona IS NOT NULL AND length(company) = 11
), reach(id_persona, company) AS (
    SELECT * FROM ties
    UNION
    SELECT reach.id_persona, onward.company
    FROM reach JOIN ties partner USING (company)
    JOIN ties onward ON onward.id_persona = partner.id_persona
)
SELECT reach.id_persona, min(ties.id_persona) AS network_id,
       count(DISTINCT ties.id_persona) AS n_people, count(DISTINCT company) AS n_companies,
       count(DISTINCT ties.id_persona)
           FILTER (ties.id_persona IN (SELECT id_persona FROM b00)) AS n_members
FROM reach JOIN ties USING (company)
GROUP BY reach.id_persona
