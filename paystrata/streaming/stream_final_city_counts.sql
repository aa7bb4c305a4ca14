SELECT batch_start, ciudad, count(*) AS n,
    batch_start < (SELECT max(batch_start) FROM topic) - INTERVAL 1 MINUTE AS is_final
FROM topic
GROUP BY batch_start, ciudad
