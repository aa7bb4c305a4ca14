WITH archived AS (SELECT fecha, importe, cuentacorriente, tarjeta FROM archive),
streamed AS (SELECT fecha, importe, cuentacorriente, tarjeta FROM topic),
outcomes AS (
    SELECT 'both' AS side, * FROM (SELECT * FROM archived INTERSECT ALL SELECT * FROM streamed)
    UNION ALL SELECT 'archive', * FROM (SELECT * FROM archived EXCEPT ALL SELECT * FROM streamed)
    UNION ALL SELECT 'topic', * FROM (SELECT * FROM streamed EXCEPT ALL SELECT * FROM archived)
)
SELECT fecha::DATE AS pay_day, count(*) FILTER (side = 'both') AS n_matched,
    count(*) FILTER (side = 'archive') AS n_archive_only, count(*) FILTER (side = 'topic') AS n_topic_only,
    coalesce(sum(importe) FILTER (side = 'archive'), 0)::DOUBLE AS archive_only_total,
    coalesce(sum(importe) FILTER (side = 'topic'), 0)::DOUBLE AS topic_only_total
FROM outcomes
GROUP BY ALL
