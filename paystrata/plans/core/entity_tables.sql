SELECT payment_id AS id, nombre, cuentacorriente, 0::DOUBLE AS balance, tarjeta, ciudad,
    importe::DOUBLE AS importe, descripcion, categoria, fecha, latitud, longitud, 'N/A' AS pais
FROM archive_as_written
