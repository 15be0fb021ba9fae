SELECT topic_partition, topic_offset, msg_key, value, published_at::TIMESTAMP AS published_at FROM tick_messages
