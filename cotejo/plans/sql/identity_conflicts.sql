SELECT id_persona, column_name, count(DISTINCT written) AS n_values, min(written) AS lowest_value,
       max(written) AS highest_value
FROM (
    UNPIVOT (SELECT id_persona, COLUMNS(* EXCLUDE (id_persona))::VARCHAR FROM datos)
    ON COLUMNS(* EXCLUDE (id_persona)) INTO NAME column_name VALUE written
)
WHERE id_persona IS NOT NULL
GROUP BY 1, 2
HAVING n_values > 1
