SELECT cuentacorriente, 'unregistered' AS finding, 0::BIGINT AS n_register_rows, count(*) AS n,
    sum(importe)::DOUBLE AS total
FROM archive ANTI JOIN register USING (cuentacorriente)
WHERE cuentacorriente IS NOT NULL
GROUP BY cuentacorriente
UNION ALL
SELECT cuentacorriente, 'dormant', count(*), 0, 0
FROM register ANTI JOIN archive USING (cuentacorriente)
GROUP BY cuentacorriente
