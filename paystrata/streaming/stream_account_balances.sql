WITH spending AS (
    SELECT cuentacorriente, count(*) AS n, sum(importe)::DOUBLE AS spent, max(fecha) AS last_fecha
    FROM topic
    WHERE cuentacorriente IS NOT NULL
    GROUP BY cuentacorriente
)
SELECT spending.*, holder_id, coalesce(holders.balance, 0) - spent AS balance,
    spent > coalesce(holders.balance, 0) AS is_overdrawn
FROM spending LEFT JOIN holders USING (cuentacorriente)
