SELECT payment_id, cuentacorriente, nombre, fecha, importe::DOUBLE AS importe,
    row_number() OVER (PARTITION BY cuentacorriente ORDER BY fecha DESC, payment_id DESC) AS recency,
    (sum(importe) OVER (PARTITION BY cuentacorriente))::DOUBLE AS period_total
FROM archive
WHERE fecha >= TIMESTAMP '2009-01-21' AND fecha < TIMESTAMP '2009-02-01'
