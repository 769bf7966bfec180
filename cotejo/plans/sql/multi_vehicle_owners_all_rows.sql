SELECT * FROM padron_automotores v
WHERE (SELECT count(*) FROM datos d WHERE d.id_persona = v.id_persona)
    * (SELECT count(*) FROM padron_automotores o WHERE o.id_persona = v.id_persona) > 2
