SELECT DISTINCT cuentacorriente, pay_day, count(*) OVER (PARTITION BY cuentacorriente, pay_day) AS n_day,
    count(*) OVER span AS n_ten_days, (sum(importe) OVER span)::DOUBLE AS total_ten_days
FROM archive
WHERE cuentacorriente IS NOT NULL
WINDOW span AS (PARTITION BY cuentacorriente ORDER BY pay_day RANGE INTERVAL 9 DAY PRECEDING)
