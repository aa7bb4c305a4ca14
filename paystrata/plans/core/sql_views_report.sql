WITH stages AS (
    SELECT 'loaded' AS view_stage, * REPLACE ('N/A' AS categoria) FROM archive_as_written
    UNION ALL SELECT 'categorized', * FROM archive_as_written
)
SELECT view_stage, tarjeta, categoria, count(*) AS n, sum(importe)::DOUBLE AS total,
    count(DISTINCT nombre) AS n_names, count(latitud) AS n_located
FROM stages
GROUP BY view_stage, tarjeta, categoria
