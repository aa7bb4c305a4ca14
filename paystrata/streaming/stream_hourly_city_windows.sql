WITH payments AS (SELECT *, received_at > fecha + INTERVAL 1 HOUR AS is_late FROM topic)
SELECT date_trunc('hour', fecha) AS window_start, ciudad, count(*) FILTER (NOT is_late) AS n,
    coalesce(sum(importe) FILTER (NOT is_late), 0)::DOUBLE AS total, count(*) FILTER (is_late) AS n_late
FROM payments
GROUP BY ALL
