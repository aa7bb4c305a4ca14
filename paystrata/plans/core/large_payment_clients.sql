SELECT payment_id, nombre, importe::DOUBLE AS importe FROM archive_as_written WHERE importe > 5000
