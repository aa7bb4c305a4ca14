WITH pauses AS (
    SELECT *, fecha > lag(fecha) OVER (PARTITION BY cuentacorriente ORDER BY fecha) + INTERVAL 30 MINUTE AS after_pause
    FROM topic
    WHERE cuentacorriente IS NOT NULL
),
numbered AS (
    SELECT *, count(*) FILTER (after_pause) OVER (PARTITION BY cuentacorriente ORDER BY fecha) AS outing_no
    FROM pauses
)
SELECT cuentacorriente, min(fecha) AS first_fecha, max(fecha) AS last_fecha, count(*) AS n,
    count(*) FILTER (categoria = 'Ocio') AS n_leisure, sum(importe)::DOUBLE AS total
FROM numbered
GROUP BY cuentacorriente, outing_no
