SELECT id_persona, count(*) AS n_records, count(dominio) AS n_plated
FROM padron_automotores
WHERE id_persona IS NOT NULL
GROUP BY id_persona
