SELECT id_persona, qid, cuit, prov_actividad, localidad
FROM b00
WHERE id_persona IN (
    SELECT id_persona FROM b00 one JOIN b00 other USING (id_persona)
    WHERE one.prov_actividad <> other.prov_actividad
)
