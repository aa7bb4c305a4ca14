WITH edges AS (
    SELECT box_id, unnest(outline) AS a, unnest(outline[2:] || outline[:1]) AS b
    FROM boxes
    WHERE len(outline) >= 3
        AND len(list_filter(outline, lambda c: isfinite(c.lat) AND isfinite(c.lon))) = len(outline)
),
relative AS (
    SELECT latitud, longitud, box_id, pais, area, (a.lat > latitud) <> (b.lat > latitud) AS straddles,
        latitud - a.lat AS y, longitud - a.lon AS x, b.lat - a.lat AS dy, b.lon - a.lon AS dx,
        CASE WHEN dx = 0 AND dy = 0 THEN 0 ELSE greatest(0, least(1, (x * dx + y * dy) / (dx * dx + dy * dy))) END AS t
    FROM (SELECT DISTINCT latitud, longitud FROM archive)
    JOIN boxes ON latitud BETWEEN lat_min AND lat_max AND longitud BETWEEN lon_min AND lon_max
    JOIN edges USING (box_id)
),
inside AS (
    SELECT latitud, longitud, box_id, pais, area
    FROM relative
    GROUP BY ALL
    HAVING count(*) FILTER (straddles AND x < dx * y / dy) % 2 = 1
        OR min(sqrt((x - t * dx) ^ 2 + (y - t * dy) ^ 2)) <= 1e-9
)
SELECT payment_id, box_id, pais
FROM archive LEFT JOIN inside USING (latitud, longitud)
QUALIFY row_number() OVER (PARTITION BY payment_id ORDER BY area, box_id) = 1
