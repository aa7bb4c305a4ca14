SELECT msg_partition, msg_offset, batch_start, nombre FROM topic_as_written WHERE descripcion = 'leasing'
