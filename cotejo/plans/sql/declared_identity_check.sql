SELECT id_persona, min(levenshtein(name, @fold(deno)))::INTEGER AS name_distance,
       bool_or(fnac_orig = fnac) AS birth_matches, bool_or(document = ndoc) AS document_matches
FROM @declared_identities form JOIN datos USING (id_persona)
GROUP BY id_persona
