SELECT task, batch_start, msg_partition, msg_offset, nombre, ciudad, tarjeta, fecha, n, amount::DOUBLE AS amount
FROM (
    SELECT 1 AS task, batch_start, ciudad, count(*) AS n FROM topic_as_written GROUP BY ALL
    UNION ALL BY NAME
    SELECT 2 AS task, batch_start, msg_partition, msg_offset, nombre, importe AS amount
    FROM topic_as_written WHERE importe > 5000
    UNION ALL BY NAME
    SELECT 3 AS task, batch_start, nombre, ciudad, count(*) AS n FROM topic_as_written GROUP BY ALL
    UNION ALL BY NAME
    SELECT 4 AS task, batch_start, msg_partition, msg_offset FROM topic_as_written WHERE categoria = 'Ocio'
    UNION ALL BY NAME
    SELECT 5 AS task, batch_start, msg_partition, msg_offset, fecha
    FROM topic_as_written WHERE fecha > TIMESTAMP '2009-01-20'
    UNION ALL BY NAME
    SELECT 6 AS task, batch_start, tarjeta, sum(importe) * 0.02 AS amount FROM topic_as_written GROUP BY ALL
    UNION ALL BY NAME
    SELECT 7 AS task, batch_start, msg_partition, msg_offset, nombre FROM topic_as_written WHERE descripcion = 'leasing'
)
