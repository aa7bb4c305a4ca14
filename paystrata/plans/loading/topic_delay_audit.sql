WITH arrivals AS (
    SELECT m.msg_partition, m.received_at, fecha,
        (epoch_us(m.received_at) - epoch_us(fecha)) / 1e6 AS delay,
        max(fecha) OVER (PARTITION BY m.msg_partition ORDER BY m.msg_offset
            ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS latest_seen
    FROM payment_messages m LEFT JOIN topic USING (msg_partition, msg_offset)
)
SELECT msg_partition, received_at::DATE AS received_day, count(*) AS n_messages, count(fecha) AS n_valid,
    count(*) FILTER (delay > 3600) AS n_late,
    count(*) FILTER (fecha < latest_seen - INTERVAL 1 HOUR) AS n_behind, max(delay) AS max_delay
FROM arrivals
GROUP BY ALL
