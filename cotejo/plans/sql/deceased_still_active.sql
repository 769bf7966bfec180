SELECT *, is_active AND is_deceased AS to_cancel
FROM (
    SELECT id_persona, qid, cuit,
           EXISTS (FROM cuits WHERE cuits.cuit = b00.cuit) AS is_active,
           EXISTS (FROM fallecidos WHERE fallecidos.id_persona = b00.id_persona) AS is_deceased
    FROM b00
)
