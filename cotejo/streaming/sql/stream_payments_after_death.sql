SELECT line_no, id_persona, tabla, @period(periodo_base) AS periodo, death_date
FROM beneficios
JOIN (SELECT id_persona, min(@date(ffall)) AS death_date FROM fallecidos GROUP BY id_persona) deaths
    USING (id_persona)
WHERE periodo > strftime(death_date, '%Y%m')
