SELECT pay_day, ciudad, count(*) AS n, sum(importe)::DOUBLE AS total, count(DISTINCT file_name) AS n_files
FROM exports
GROUP BY pay_day, ciudad
