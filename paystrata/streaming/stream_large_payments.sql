SELECT msg_partition, msg_offset, nombre, importe::DOUBLE AS importe FROM topic_as_written WHERE importe > 5000
