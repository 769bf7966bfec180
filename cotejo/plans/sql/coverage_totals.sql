SELECT coalesce(sum(COLUMNS(* EXCLUDE (provincia, localidad, sexo))), 0)::BIGINT FROM @area_groups
