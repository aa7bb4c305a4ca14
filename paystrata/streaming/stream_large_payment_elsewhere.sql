SELECT p.msg_partition, p.msg_offset, p.cuentacorriente, p.ciudad, p.importe::DOUBLE AS importe,
    count(*) AS n_witnesses
FROM topic p JOIN topic w
    ON w.cuentacorriente = p.cuentacorriente AND w.ciudad <> p.ciudad
    AND w.fecha BETWEEN p.fecha - INTERVAL 60 MINUTE AND p.fecha
WHERE p.importe > 5000
GROUP BY ALL
