SELECT * FROM empleo_dependiente
QUALIFY row_number() OVER (PARTITION BY id_persona ORDER BY line_no) = 1
