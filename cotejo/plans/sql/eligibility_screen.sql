WITH labelled AS (
    SELECT id_persona, cuit, ndoc, deno, if(@integer(c.sexo) = 1, 'M', 'F') AS sexo, fnac, ffall,
           grado_confiab,
           if(many_properties, 'Si', 'No') AS inmuebles,
           if(many_vehicles, 'Si', 'No') AS muebles,
           if(source = 105, 'Si', 'No') AS servicio_domestico,
           if(wage > 70981, 'Si', 'No') AS dependiente,
           if(partner, 'Si', 'No') AS juridicas,
           if(pension > 70981, 'Si', 'No') AS jub_pen,
           if(dead, 'Si', 'No') AS fallecido
    FROM @screened_combinations c
)
SELECT DISTINCT * FROM labelled
WHERE 'Si' IN (inmuebles, muebles, servicio_domestico, dependiente, juridicas, jub_pen, fallecido)
