SELECT line_id, file_name, pay_day, fecha, importe::DOUBLE AS importe, tarjeta, nombre, ciudad,
    cuentacorriente, latitud, longitud, descripcion
FROM exports
