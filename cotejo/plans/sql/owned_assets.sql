SELECT id_persona, true AS is_vehicle, @plate(dominio) AS plate,
       @date(fecha_titu_desde) AS owned_from, NULL::VARCHAR AS parcel
FROM padron_automotores WHERE id_persona IS NOT NULL
UNION ALL
SELECT id_persona, false, NULL, NULL, length(provincia) || ':' || provincia || partida
FROM inmuebles WHERE id_persona IS NOT NULL
