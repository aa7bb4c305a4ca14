WITH located AS (
    SELECT pay_day, pais, importe
    FROM topic LEFT JOIN boxes ON latitud BETWEEN lat_min AND lat_max AND longitud BETWEEN lon_min AND lon_max
    QUALIFY row_number() OVER (PARTITION BY msg_partition, msg_offset ORDER BY area, box_id) = 1
)
SELECT pay_day, pais, count(*) AS n, sum(importe)::DOUBLE AS total, (sum(importe) * 0.02)::DOUBLE AS commission
FROM located
GROUP BY pay_day, pais
