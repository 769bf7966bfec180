SELECT id_persona, count(DISTINCT @plate(dominio)) AS n_plates
FROM padron_automotores
WHERE id_persona IN (SELECT id_persona FROM datos)
GROUP BY id_persona
HAVING n_plates > 2
