SELECT sexo AS code, if(@integer(sexo) = 1, 'M', 'F') AS label,
       count(DISTINCT id_persona) AS n_people
FROM datos
GROUP BY sexo
