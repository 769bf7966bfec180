SELECT id_persona, count(*) AS n_records FROM @multi_property_owners GROUP BY id_persona
