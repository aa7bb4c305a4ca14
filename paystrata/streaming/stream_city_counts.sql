SELECT batch_start, ciudad, count(*) AS n,
    row_number() OVER (PARTITION BY batch_start ORDER BY count(*) DESC, ciudad NULLS LAST) AS batch_rank
FROM topic_as_written
GROUP BY batch_start, ciudad
