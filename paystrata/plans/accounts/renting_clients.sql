SELECT cuentacorriente, nombre, count(*) AS n, sum(importe)::DOUBLE AS total, min(fecha) AS first_fecha,
    max(fecha) AS last_fecha, last(importe ORDER BY fecha, payment_id)::DOUBLE AS last_rent
FROM archive
WHERE descripcion = 'leasing'
GROUP BY cuentacorriente, nombre
