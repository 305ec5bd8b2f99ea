-- uses: decode_topic_records
WITH readable AS (
  SELECT *, status = 'delete' AS is_delete,
    row_number() OVER (ORDER BY log_offset, log_partition, topic) AS seq
  FROM decode_topic_records
  WHERE status IN ('upsert', 'delete')
),
cash_log AS (FROM readable WHERE topic = 'cash'),
position_log AS (FROM readable WHERE topic = 'positions'),
quote_log AS (FROM readable WHERE topic = 'quotes'),
ledger_log AS (FROM readable WHERE topic = 'ledger')
FROM (${account_values})
