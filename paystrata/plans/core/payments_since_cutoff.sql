SELECT payment_id, nombre, fecha FROM archive_as_written WHERE fecha > TIMESTAMP '2009-01-20'
