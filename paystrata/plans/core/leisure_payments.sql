SELECT payment_id, categoria FROM archive_as_written WHERE categoria = 'Ocio'
