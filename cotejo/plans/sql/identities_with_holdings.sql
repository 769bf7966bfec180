SELECT id_persona, cuit, deno,
       EXISTS (FROM padron_automotores o WHERE o.id_persona = datos.id_persona) AS has_vehicle,
       EXISTS (FROM inmuebles o WHERE o.id_persona = datos.id_persona) AS has_property
FROM datos
