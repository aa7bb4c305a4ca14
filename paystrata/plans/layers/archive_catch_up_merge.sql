SELECT msg_partition, msg_offset, fecha, importe::DOUBLE AS importe, cuentacorriente, tarjeta, nombre, ciudad
FROM topic t
WHERE NOT EXISTS (
    SELECT 1 FROM archive a
    WHERE a.fecha = t.fecha AND a.importe = t.importe
        AND a.cuentacorriente IS NOT DISTINCT FROM t.cuentacorriente AND a.tarjeta IS NOT DISTINCT FROM t.tarjeta)
QUALIFY row_number() OVER (
    PARTITION BY fecha, importe, cuentacorriente, tarjeta ORDER BY received_at, msg_partition, msg_offset) = 1
