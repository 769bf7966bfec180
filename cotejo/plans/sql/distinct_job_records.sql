SELECT DISTINCT * EXCLUDE (line_no) FROM empleo_dependiente
