-- Each identity record with every job, pension and death record of its person.
SELECT d.*, job.source, job.monto AS wage, pension.monto AS pension, death.ffall,
       d.id_persona IN (SELECT id_persona FROM @multi_property_owners) AS many_properties,
       d.id_persona IN (SELECT id_persona FROM @multi_vehicle_owners) AS many_vehicles,
       d.id_persona IN (SELECT id_persona FROM personas_juridicas) AS partner,
       death.id_persona IS NOT NULL AS dead
FROM datos d
LEFT JOIN (SELECT DISTINCT id_persona, source, monto FROM @job_records) job USING (id_persona)
LEFT JOIN (SELECT DISTINCT id_persona, monto FROM @pension_records) pension USING (id_persona)
LEFT JOIN fallecidos death USING (id_persona)
