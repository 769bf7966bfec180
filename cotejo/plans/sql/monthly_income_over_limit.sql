WITH latest AS (
    SELECT * FROM @payment_records
    WHERE periodo IS NOT NULL AND id_persona IN (SELECT id_persona FROM b00)
    QUALIFY line_no = max(line_no) OVER (PARTITION BY id_persona, periodo, registry, payer)
)
SELECT id_persona, periodo, round(sum(amount), 2) AS total_monto, count(amount) AS n_sources,
       NOT bool_or(amount > 70981) AS only_combined
FROM latest
GROUP BY 1, 2
HAVING total_monto > 70981
