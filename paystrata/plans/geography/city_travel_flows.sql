WITH steps AS (
    SELECT *, lag(ciudad) OVER (PARTITION BY cuentacorriente ORDER BY fecha, payment_id) AS from_city
    FROM archive
    WHERE cuentacorriente IS NOT NULL AND ciudad IS NOT NULL
)
SELECT from_city, ciudad AS to_city, count(*) AS n_moves, count(DISTINCT cuentacorriente) AS n_accounts,
    sum(importe)::DOUBLE AS arrival_total
FROM steps
WHERE from_city <> ciudad
GROUP BY ALL
