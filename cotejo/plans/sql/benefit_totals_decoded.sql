SELECT b.tabla, base, tipo_prestacion,
       (SELECT min(descripcion) FROM tca
        WHERE tca.tabla = 'TCA_100' AND codigo = base) AS base_label,
       (SELECT min(descripcion) FROM tca
        WHERE tca.tabla = 'TCA_5249' AND codigo = tipo_prestacion) AS prestacion_label,
       count(*) AS n_records, count(DISTINCT id_persona) AS n_people,
       sum(@number(monto)) AS total_monto
FROM beneficios b
GROUP BY b.tabla, base, tipo_prestacion
