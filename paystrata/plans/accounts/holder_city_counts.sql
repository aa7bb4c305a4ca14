SELECT holder_id, p.ciudad, h.nombre, count(*) AS n, count(*) FILTER (importe > 5000) AS n_large,
    sum(importe)::DOUBLE AS total
FROM archive p JOIN holders h USING (cuentacorriente)
GROUP BY ALL
