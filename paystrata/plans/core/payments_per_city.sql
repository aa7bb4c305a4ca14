SELECT ciudad, count(*) AS n FROM archive_as_written GROUP BY ciudad
