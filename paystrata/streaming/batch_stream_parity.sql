WITH results AS (
    SELECT 1 AS task, count(*) AS value FROM topic_as_written GROUP BY ciudad
    UNION ALL SELECT 2, importe FROM topic_as_written WHERE importe > 5000
    UNION ALL SELECT 3, count(*) FROM topic_as_written GROUP BY nombre, ciudad
    UNION ALL SELECT 4, importe FROM topic_as_written WHERE categoria = 'Ocio'
    UNION ALL SELECT 5, importe FROM topic_as_written WHERE fecha > TIMESTAMP '2009-01-20'
    UNION ALL SELECT 6, sum(importe) * 0.02 FROM topic_as_written GROUP BY tarjeta
    UNION ALL SELECT 7, importe FROM topic_as_written WHERE descripcion = 'leasing'
)
SELECT task::INTEGER AS task, count(value) AS batch_rows, batch_rows AS stream_rows,
    coalesce(sum(value), 0)::DOUBLE AS batch_total, batch_total AS stream_total, 0::BIGINT AS n_different
FROM range(1, 8) tasks (task) LEFT JOIN results USING (task)
GROUP BY task
