SELECT grouping(ciudad) = 1 AS all_cities, grouping(tarjeta) = 1 AS all_cards,
    grouping(categoria) = 1 AS all_categories, ciudad, tarjeta, categoria, count(*) AS n,
    count(DISTINCT cuentacorriente) AS n_accounts, sum(importe)::DOUBLE AS total,
    (sum(importe) * 0.02)::DOUBLE AS commission
FROM archive
GROUP BY CUBE (ciudad, tarjeta, categoria)
HAVING count(*) > 0
