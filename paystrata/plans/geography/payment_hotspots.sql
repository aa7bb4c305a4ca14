WITH RECURSIVE dense AS MATERIALIZED (
    SELECT floor(try_cast(latitud_text AS DECIMAL(34, 30)) * 100)::INTEGER AS cell_lat,
        floor(try_cast(longitud_text AS DECIMAL(34, 30)) * 100)::INTEGER AS cell_lon,
        count(*) AS n, sum(importe) AS total
    FROM archive
    WHERE latitud <> 0 OR longitud <> 0
    GROUP BY ALL
    HAVING count(*) >= 5
),
touching AS MATERIALIZED (
    SELECT [a.cell_lat, a.cell_lon] AS one, [b.cell_lat, b.cell_lon] AS other, b.total
    FROM dense a JOIN dense b ON abs(a.cell_lat - b.cell_lat) <= 1 AND abs(a.cell_lon - b.cell_lon) <= 1
),
reached (cell_lat, cell_lon, n, member, total) AS (
    SELECT cell_lat, cell_lon, n, [cell_lat, cell_lon], total FROM dense
    UNION SELECT cell_lat, cell_lon, n, other, touching.total FROM reached JOIN touching ON one = member
)
SELECT cell_lat, cell_lon, n, min(member)[1] AS hotspot_lat, min(member)[2] AS hotspot_lon,
    count(*) AS hotspot_cells, sum(total)::DOUBLE AS hotspot_total
FROM reached
GROUP BY cell_lat, cell_lon, n
