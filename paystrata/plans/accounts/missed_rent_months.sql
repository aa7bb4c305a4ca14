WITH rents AS (
    SELECT *, date_trunc('month', fecha) AS rent_month
    FROM archive
    WHERE descripcion = 'leasing' AND importe > 0 AND cuentacorriente IS NOT NULL
),
missed AS (
    SELECT cuentacorriente, unnest(range(min(rent_month), max(rent_month), INTERVAL 1 MONTH)) AS missed_month
    FROM rents GROUP BY cuentacorriente
    EXCEPT SELECT cuentacorriente, rent_month FROM rents
)
SELECT cuentacorriente, missed_month::DATE AS missed_month,
    last(importe ORDER BY fecha, payment_id)::DOUBLE AS expected_rent
FROM missed JOIN rents USING (cuentacorriente)
WHERE fecha < missed_month
GROUP BY ALL
