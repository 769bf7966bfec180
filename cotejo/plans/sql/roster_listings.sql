-- Each form, with its person's id repeated under every registry that lists them.
SELECT id_persona, qid, cuit, tipo_ef, cod_actividad, prov_actividad AS provincia, localidad,
       (SELECT min(r.id_persona) FROM beneficios r
        WHERE r.id_persona = b00.id_persona AND tabla = 'PNC') AS in_pnc,
       (SELECT min(r.id_persona) FROM beneficios r
        WHERE r.id_persona = b00.id_persona AND tabla = 'JUBILACIONES_PENSIONES') AS in_jub_pen,
       (SELECT min(r.id_persona) FROM empleo_dependiente r
        WHERE r.id_persona = b00.id_persona) AS in_empleo_dep,
       (SELECT min(r.id_persona) FROM beneficios r
        WHERE r.id_persona = b00.id_persona AND tabla = 'ASIGNACIONES') AS in_asig_fam,
       (SELECT min(r.id_persona) FROM fallecidos r
        WHERE r.id_persona = b00.id_persona) AS in_fallecidos,
       (SELECT min(r.id_persona) FROM personas_juridicas r
        WHERE r.id_persona = b00.id_persona) AS in_juridicas,
       (SELECT min(r.id_persona) FROM beneficios r
        WHERE r.id_persona = b00.id_persona AND tabla = 'RUBPS') AS in_rubps
FROM b00
