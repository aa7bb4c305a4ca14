WITH memberships AS (
    SELECT cuentacorriente, importe, (pay_day - unnest(range(10))::INTEGER)::TIMESTAMP AS window_start
    FROM topic
    WHERE cuentacorriente IS NOT NULL
)
SELECT cuentacorriente, window_start, window_start + INTERVAL 10 DAY AS window_end, count(*) AS n,
    sum(importe)::DOUBLE AS total
FROM memberships
GROUP BY ALL
