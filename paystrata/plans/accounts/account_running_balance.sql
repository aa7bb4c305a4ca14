SELECT payment_id, cuentacorriente, fecha, importe::DOUBLE AS importe,
    coalesce(balance, 0)
        - (sum(importe) OVER (PARTITION BY cuentacorriente ORDER BY fecha, payment_id))::DOUBLE AS balance_after
FROM archive LEFT JOIN holders USING (cuentacorriente)
WHERE cuentacorriente IS NOT NULL
