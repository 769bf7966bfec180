SELECT id_persona,
       bool_or(COLUMNS(* EXCLUDE (id_persona, cuit, ndoc, deno, sexo, fnac, ffall, grado_confiab))
               = 'Si')
FROM @eligibility_screen
GROUP BY id_persona
