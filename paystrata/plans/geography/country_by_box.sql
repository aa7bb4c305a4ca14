SELECT payment_id, latitud, longitud, box_id, pais
FROM archive LEFT JOIN boxes ON latitud BETWEEN lat_min AND lat_max AND longitud BETWEEN lon_min AND lon_max
QUALIFY row_number() OVER (PARTITION BY payment_id ORDER BY area, box_id) = 1
