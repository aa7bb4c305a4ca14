SELECT payment_id, cuentacorriente, fecha, count(*) OVER last_hour AS n_in_hour,
    (sum(importe) OVER last_hour)::DOUBLE AS hour_total
FROM archive
WHERE cuentacorriente IS NOT NULL AND importe > 0 AND importe <= 5000
WINDOW last_hour AS (PARTITION BY cuentacorriente ORDER BY fecha RANGE INTERVAL 60 MINUTE PRECEDING)
QUALIFY sum(importe) OVER last_hour > 5000
