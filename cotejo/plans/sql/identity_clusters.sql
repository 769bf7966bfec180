WITH RECURSIVE links AS (
    SELECT a.id_persona AS one, b.id_persona AS other
    FROM datos a JOIN datos b USING (cuit) WHERE cuit > 0
    UNION
    SELECT a.id_persona, b.id_persona FROM datos a JOIN datos b USING (tdoc, ndoc) WHERE ndoc > 0
), reach(id_persona, reached) AS (
    SELECT DISTINCT id_persona, id_persona FROM datos WHERE id_persona IS NOT NULL
    UNION
    SELECT id_persona, other FROM reach JOIN links ON one = reached WHERE other IS NOT NULL
)
SELECT reach.id_persona, min(reached) AS cluster_id, count(DISTINCT reached) AS cluster_size,
       count(inmuebles.id_persona) AS n_property_rows
FROM reach LEFT JOIN inmuebles ON inmuebles.id_persona = reached
GROUP BY reach.id_persona
