WITH located AS (
    SELECT cuentacorriente, tarjeta, importe, pais
    FROM archive JOIN boxes ON latitud BETWEEN lat_min AND lat_max AND longitud BETWEEN lon_min AND lon_max
    QUALIFY row_number() OVER (PARTITION BY payment_id ORDER BY area, box_id) = 1
),
homes AS (
    SELECT cuentacorriente, pais AS home_country
    FROM located
    GROUP BY cuentacorriente, pais
    QUALIFY row_number() OVER (PARTITION BY cuentacorriente ORDER BY count(*) DESC, pais) = 1
)
SELECT tarjeta, home_country, pais, pais <> home_country AS abroad, count(*) AS n,
    sum(importe)::DOUBLE AS total, (sum(importe) * 0.02)::DOUBLE AS commission
FROM located JOIN homes USING (cuentacorriente)
GROUP BY ALL
