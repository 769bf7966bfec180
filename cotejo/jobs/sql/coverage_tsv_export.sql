SELECT array_to_string(
           [if(regexp_matches(v, '[\t"\r\n]'), '"' || replace(v, '"', '""') || '"', v)
            FOR v IN fields],
           chr(9)) AS line_text
FROM (
    SELECT list_value(*COLUMNS(*)) AS fields
    FROM (SELECT coalesce(COLUMNS(*)::VARCHAR, '') FROM @coverage_by_area)
)
