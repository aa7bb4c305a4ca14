WITH months AS (
    SELECT tarjeta, date_trunc('month', fecha)::DATE AS pay_month, count(*) AS n, sum(importe) AS amount
    FROM archive GROUP BY ALL
)
SELECT tarjeta, pay_month, n, amount::DOUBLE AS total, (amount * 0.02)::DOUBLE AS commission,
    (sum(amount) OVER (PARTITION BY tarjeta ORDER BY pay_month) * 0.02)::DOUBLE AS commission_to_date
FROM months
