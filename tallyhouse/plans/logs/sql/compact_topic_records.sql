SELECT topic, log_partition, log_offset, ts, octet_length(record_value) AS value_bytes,
  count(*) OVER same_key - 1 AS superseded
FROM (SELECT DISTINCT * FROM topic_records WHERE record_key IS NOT NULL)
WINDOW same_key AS (PARTITION BY topic, log_partition, record_key)
QUALIFY log_offset = max(log_offset) OVER same_key
