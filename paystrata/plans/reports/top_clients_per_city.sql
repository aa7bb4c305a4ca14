WITH counts AS (
    SELECT ciudad, nombre, count(*) AS n, sum(count(*)) OVER (PARTITION BY ciudad) AS n_city
    FROM archive GROUP BY ciudad, nombre
)
SELECT ciudad, nombre, (row_number() OVER (PARTITION BY ciudad ORDER BY n DESC, nombre))::INTEGER AS city_rank,
    n, n / n_city AS city_share
FROM counts
WHERE ciudad IS NOT NULL AND nombre IS NOT NULL
QUALIFY city_rank <= 10
