SELECT payment_id, nombre, ciudad FROM archive_as_written
WHERE ciudad = 'Amsterdam'
ORDER BY payment_id LIMIT 5
