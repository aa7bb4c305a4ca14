WITH instalments AS (
    SELECT cuentacorriente, descripcion, importe, pay_day,
        pay_day - lag(pay_day) OVER (PARTITION BY cuentacorriente, descripcion, importe ORDER BY pay_day) AS gap
    FROM archive
    WHERE cuentacorriente IS NOT NULL AND importe > 0
    GROUP BY cuentacorriente, descripcion, importe, pay_day
),
series AS (
    SELECT *, max(CASE WHEN gap BETWEEN 25 AND 35 THEN NULL ELSE pay_day END)
        OVER (PARTITION BY cuentacorriente, descripcion, importe ORDER BY pay_day) AS first_day
    FROM instalments
)
SELECT cuentacorriente, descripcion, importe::DOUBLE AS importe, first_day, max(pay_day) AS last_day,
    count(*) AS n_instalments, last_day + ((last_day - first_day) // (n_instalments - 1))::INTEGER AS next_due
FROM series
GROUP BY cuentacorriente, descripcion, importe, first_day
HAVING count(*) >= 3
