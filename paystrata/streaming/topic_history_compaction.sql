SELECT msg_partition, msg_offset, received_at::DATE AS received_day, received_at, msg_value
FROM payment_messages
