SELECT msg_partition, msg_offset, cuentacorriente, importe::DOUBLE AS importe, holder_id,
    h.nombre AS holder_name, h.ciudad AS home_city, p.ciudad <> h.ciudad AS away
FROM topic p LEFT JOIN holders h USING (cuentacorriente)
