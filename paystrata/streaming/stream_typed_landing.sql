SELECT msg_partition, msg_offset, verdict, fecha, importe::DOUBLE AS importe, nombre, cuentacorriente,
    tarjeta, ciudad, descripcion, categoria
FROM topic
UNION ALL BY NAME
SELECT msg_partition, msg_offset, verdict FROM judged_records WHERE origin = 'topic' AND verdict <> 'valid'
