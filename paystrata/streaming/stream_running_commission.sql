SELECT tarjeta, count(*) AS n, sum(importe)::DOUBLE AS total, (sum(importe) * 0.02)::DOUBLE AS commission,
    max(fecha) AS last_fecha
FROM topic
GROUP BY tarjeta
