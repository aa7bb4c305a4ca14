WITH entries AS (
    SELECT payment_id, cuentacorriente, fecha, abs(importe) AS amount, importe < 0 AS is_refund
    FROM archive
    WHERE cuentacorriente IS NOT NULL
),
nested AS (
    SELECT *, is_refund::INTEGER + sum(CASE WHEN is_refund THEN -1 ELSE 1 END) OVER so_far AS depth
    FROM entries
    WINDOW so_far AS (PARTITION BY cuentacorriente, amount ORDER BY fecha, is_refund, payment_id)
)
SELECT payment_id AS refund_id, cuentacorriente, amount::DOUBLE AS amount, fecha AS refunded_at,
    lag(payment_id) OVER turns AS payment_id, lag(fecha) OVER turns AS paid_at
FROM nested
WINDOW turns AS (PARTITION BY cuentacorriente, amount, depth ORDER BY fecha, is_refund, payment_id)
QUALIFY is_refund
