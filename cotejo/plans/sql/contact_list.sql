SELECT id_persona, nro_formulario, apellido_orig AS apellido, nombre_orig AS nombre, telefono,
       concat_ws(' ', calle, numero, piso, depto) AS domicilio, cod_post, localidad,
       prov_orig AS provincia
FROM b00
