WITH payments AS (
    SELECT *, count(*) OVER (PARTITION BY cuentacorriente, ciudad) AS n_in_city
    FROM archive
    WHERE cuentacorriente IS NOT NULL
)
SELECT cuentacorriente, count(*) AS n, sum(importe)::DOUBLE AS total, (sum(importe) * 0.02)::DOUBLE AS commission,
    count(*) FILTER (importe > 5000) AS n_large, count(*) FILTER (categoria = 'Ocio') AS n_leisure,
    count(*) FILTER (fecha > TIMESTAMP '2009-01-20') AS n_recent,
    count(*) FILTER (descripcion = 'leasing') > 0 AS pays_rent, count(DISTINCT ciudad) AS n_cities,
    first(ciudad ORDER BY n_in_city DESC, ciudad) FILTER (ciudad IS NOT NULL) AS main_city
FROM payments
GROUP BY cuentacorriente
