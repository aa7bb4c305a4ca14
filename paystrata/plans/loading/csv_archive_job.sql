WITH countries AS (
    SELECT line_id, pais
    FROM exports LEFT JOIN boxes ON latitud BETWEEN lat_min AND lat_max AND longitud BETWEEN lon_min AND lon_max
    QUALIFY row_number() OVER (PARTITION BY line_id ORDER BY area, box_id) = 1)
SELECT r.line_id AS payment_id, nullif(fecha, '') AS fecha, nullif(c1, '') AS c1,
    nullif(importe, '') AS importe, nullif(tarjeta, '') AS tarjeta, nullif(nombre, '') AS nombre,
    nullif(ciudad, '') AS ciudad, nullif(cuentacorriente, '') AS cuentacorriente, nullif(c7, '') AS c7,
    nullif(latitud, '') AS latitud, nullif(longitud, '') AS longitud,
    nullif(descripcion, '') AS descripcion, c.line_id IS NOT NULL AS is_valid, pais
FROM raw_records r LEFT JOIN countries c ON r.line_id = c.line_id
WHERE origin = 'export' AND well_formed
