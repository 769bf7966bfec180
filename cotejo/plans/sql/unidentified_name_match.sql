SELECT qid, datos.id_persona, min(levenshtein(name, @fold(deno)))::INTEGER AS name_distance,
       count(*) OVER (PARTITION BY qid) AS n_candidates
FROM @declared_identities form JOIN datos ON fnac = fnac_orig
WHERE form.id_persona IS NULL AND qid IS NOT NULL AND datos.id_persona IS NOT NULL
  AND fnac <> DATE '1900-01-01'
GROUP BY qid, datos.id_persona
HAVING name_distance <= 2
