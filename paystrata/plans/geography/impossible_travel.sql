WITH steps AS (
    SELECT *, lag(payment_id) OVER account AS previous_id, lag(latitud) OVER account AS lat,
        lag(longitud) OVER account AS lon, date_diff('minute', lag(fecha) OVER account, fecha) AS gap_minutes
    FROM archive
    WHERE cuentacorriente IS NOT NULL AND (latitud <> 0 OR longitud <> 0)
    WINDOW account AS (PARTITION BY cuentacorriente ORDER BY fecha, payment_id)
)
SELECT payment_id, previous_id, cuentacorriente,
    2 * 6371 * asin(least(1, sqrt(sin(radians(latitud - lat) / 2) ^ 2
        + cos(radians(lat)) * cos(radians(latitud)) * sin(radians(longitud - lon) / 2) ^ 2))) AS distance_km,
    gap_minutes
FROM steps
WHERE previous_id IS NOT NULL AND distance_km > 100 AND distance_km > 15 * gap_minutes
