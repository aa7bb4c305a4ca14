WITH distances AS (
    SELECT p.latitud, p.longitud, place_id, k.ciudad AS place_name, pais,
        2 * 6371 * asin(least(1, sqrt(sin(radians(k.latitud - p.latitud) / 2) ^ 2
            + cos(radians(p.latitud)) * cos(radians(k.latitud)) * sin(radians(k.longitud - p.longitud) / 2) ^ 2
        ))) AS distance_km
    FROM (SELECT DISTINCT latitud, longitud FROM archive) p
    JOIN (SELECT * FROM known_places WHERE abs(latitud) <= 90 AND abs(longitud) <= 180) k
        ON k.latitud BETWEEN p.latitud - 1 AND p.latitud + 1
),
nearest AS (
    SELECT * FROM distances
    WHERE distance_km <= 50
    QUALIFY row_number() OVER (PARTITION BY latitud, longitud ORDER BY round(distance_km, 9), place_id) = 1
)
SELECT payment_id, place_id, place_name, pais, distance_km
FROM archive LEFT JOIN nearest USING (latitud, longitud)
