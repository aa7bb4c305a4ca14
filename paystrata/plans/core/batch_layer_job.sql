SELECT 1 AS task, NULL::BIGINT AS id, NULL::VARCHAR AS nombre, ciudad, count(*) AS n
FROM exports_as_written GROUP BY ciudad
UNION ALL SELECT 2, line_id, nombre, NULL, NULL FROM exports_as_written WHERE importe > 5000
UNION ALL SELECT 3, NULL, nombre, ciudad, count(*) FROM exports_as_written GROUP BY nombre, ciudad
UNION ALL SELECT 4, line_id, NULL, NULL, NULL FROM exports_as_written WHERE categoria = 'Ocio'
UNION ALL SELECT 5, line_id, NULL, NULL, NULL FROM exports_as_written WHERE fecha > TIMESTAMP '2009-01-20'
