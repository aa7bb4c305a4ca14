WITH changes AS (
    SELECT *, tarjeta IS DISTINCT FROM
        lag(tarjeta) OVER (PARTITION BY cuentacorriente ORDER BY fecha, payment_id) AS is_change
    FROM archive
    WHERE cuentacorriente IS NOT NULL AND tarjeta IS NOT NULL
),
numbered AS (
    SELECT *, count(*) FILTER (is_change) OVER (PARTITION BY cuentacorriente ORDER BY fecha, payment_id) AS period_no
    FROM changes
)
SELECT cuentacorriente, period_no, tarjeta, min(fecha) AS valid_from,
    lead(min(fecha)) OVER (PARTITION BY cuentacorriente ORDER BY period_no) AS valid_to, count(*) AS n
FROM numbered
GROUP BY cuentacorriente, period_no, tarjeta
