SELECT msg_partition, msg_offset, nombre, fecha FROM topic_as_written WHERE fecha > TIMESTAMP '2009-01-20'
