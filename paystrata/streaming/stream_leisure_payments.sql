SELECT msg_partition, msg_offset, descripcion, categoria FROM topic_as_written WHERE categoria = 'Ocio'
