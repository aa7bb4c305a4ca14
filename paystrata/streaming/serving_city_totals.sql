WITH supplied AS (
    SELECT * FROM archive WHERE fecha < TIMESTAMP '2009-02-01'
    UNION ALL SELECT * FROM topic WHERE fecha >= TIMESTAMP '2009-02-01'
)
SELECT ciudad, count(payment_id) AS n_batch, count(msg_offset) AS n_speed, count(*) AS n,
    sum(importe)::DOUBLE AS total
FROM supplied
GROUP BY ciudad
