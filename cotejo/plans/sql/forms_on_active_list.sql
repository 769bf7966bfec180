SELECT id_persona, qid, cuit, (SELECT count(*) FROM cuits WHERE cuits.cuit = b00.cuit) AS matches
FROM b00
