WITH payments AS (
    SELECT *, count(*) FILTER (descripcion = 'leasing') OVER (PARTITION BY cuentacorriente) > 0 AS renter
    FROM archive
    WHERE cuentacorriente IS NOT NULL
)
SELECT ciudad, renter, count(DISTINCT cuentacorriente) AS n_accounts, count(*) AS n,
    count(*) FILTER (categoria = 'Ocio') / count(*) AS leisure_share,
    coalesce(sum(importe) FILTER (categoria = 'Ocio'), 0)::DOUBLE AS leisure_total
FROM payments
WHERE descripcion IS DISTINCT FROM 'leasing'
GROUP BY ciudad, renter
