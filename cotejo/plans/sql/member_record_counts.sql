SELECT id AS id_persona,
       (SELECT count(*) FROM datos r WHERE r.id_persona = id) AS n_identities,
       (SELECT count(*) FROM empleo_dependiente r WHERE r.id_persona = id) AS n_jobs,
       (SELECT count(*) FROM @pension_records r WHERE r.id_persona = id) AS n_pensions,
       (SELECT count(*) FROM padron_automotores r WHERE r.id_persona = id) AS n_vehicles,
       (SELECT count(*) FROM inmuebles r WHERE r.id_persona = id) AS n_properties,
       (SELECT count(*) FROM personas_juridicas r WHERE r.id_persona = id) AS n_company_ties,
       (SELECT count(*) FROM fallecidos r WHERE r.id_persona = id) AS n_deaths
FROM (SELECT DISTINCT id_persona AS id FROM b00 WHERE id_persona IS NOT NULL)
