SELECT registry, line_no, id_persona, payer, periodo, amount AS monto FROM @payment_records
