SELECT min(payment_id) AS payment_id, fecha, importe::DOUBLE AS importe, cuentacorriente, count(*) AS n_copies
FROM archive
GROUP BY fecha, c1, importe, tarjeta, nombre, ciudad, cuentacorriente, c7, latitud_text, longitud_text, descripcion
