SELECT topic, kafka_partition, min(msg_offset) AS first_offset, max(msg_offset) AS last_offset, count(DISTINCT msg_offset) AS messages,
       max(msg_offset) - min(msg_offset) + 1 - count(DISTINCT msg_offset) AS missing, count(*) - count(DISTINCT msg_offset) AS replays,
       count(DISTINCT msg_offset) FILTER (WHERE msg_value IS NULL) AS empty, max(msg_ts) AS last_ts
FROM log_messages GROUP BY topic, kafka_partition
