WITH cities AS (
    SELECT ciudad, count(*) AS n, list(importe::DOUBLE ORDER BY importe) AS amounts,
        count(*) FILTER (importe > 5000) AS n_large
    FROM archive GROUP BY ciudad
)
SELECT ciudad, n, amounts[(50 * n + 99) // 100] AS p50, amounts[(90 * n + 99) // 100] AS p90,
    amounts[(99 * n + 99) // 100] AS p99, n_large / n AS large_share
FROM cities
