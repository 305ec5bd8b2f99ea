WITH texts AS (
  SELECT *, try(decode(record_key)) AS key_text, try(decode(record_value)) AS value_text
  FROM (SELECT DISTINCT * FROM topic_records)
),
documents AS (
  SELECT *, if(json_valid(key_text), key_text, 'null') AS k,
    if(json_valid(value_text), value_text, 'null') AS v,
    CASE topic
      WHEN 'cash' THEN 'cash_value' WHEN 'positions' THEN 'quantity' WHEN 'quotes' THEN 'price'
      ELSE 'inout_value'
    END AS amount_name,
    if(topic = 'ledger', 'id', 'uid') AS number_name
  FROM texts
),
typed AS (
  SELECT *,
    if(json_type(k, number_name) LIKE '%BIGINT', try_cast(k ->> number_name AS BIGINT), NULL)
      AS key_number,
    if(json_type(k, 'stock_id') = 'VARCHAR', k ->> 'stock_id', NULL) AS key_stock,
    if(json_type(v, 'uid') LIKE '%BIGINT', try_cast(v ->> 'uid' AS BIGINT), NULL) AS holder,
    if(json_type(v, 'inout_type') = 'VARCHAR', v ->> 'inout_type', NULL) AS entry_type,
    if(
      json_type(v, amount_name) IN ('BIGINT', 'UBIGINT', 'DOUBLE'),
      try_cast(v ->> amount_name AS DOUBLE),
      NULL
    ) AS amount
  FROM documents
),
classified AS (
  SELECT *,
    CASE
      WHEN topic NOT IN ('cash', 'positions', 'quotes', 'ledger') THEN 'unknown_topic'
      WHEN topic <> 'quotes' AND key_number IS NULL THEN 'bad_key'
      WHEN topic IN ('positions', 'quotes') AND key_stock IS NULL THEN 'bad_key'
      WHEN record_value IS NULL THEN 'delete'
      WHEN json_type(v) <> 'OBJECT' THEN 'bad_value'
      WHEN (v ->> amount_name) IS NOT NULL AND amount IS NULL THEN 'bad_value'
      WHEN topic <> 'ledger' THEN 'upsert'
      WHEN (v ->> 'uid') IS NOT NULL AND holder IS NULL THEN 'bad_value'
      WHEN (v ->> 'inout_type') IS NOT NULL AND entry_type IS NULL THEN 'bad_value'
      ELSE 'upsert'
    END AS status,
    if(status IN ('upsert', 'delete'), topic, '') AS keyed,
    if(status = 'upsert', topic, '') AS filled
  FROM typed
)
SELECT topic, log_partition, log_offset, ts, status,
  if(keyed = 'ledger', key_number, NULL) AS id,
  CASE WHEN keyed IN ('cash', 'positions') THEN key_number WHEN filled = 'ledger' THEN holder END
    AS uid,
  if(keyed IN ('positions', 'quotes'), key_stock, NULL) AS stock_id,
  if(filled = 'cash', amount, NULL) AS cash_value,
  if(filled = 'positions', amount, NULL) AS quantity,
  if(filled = 'quotes', amount, NULL) AS price,
  if(filled = 'ledger', entry_type, NULL) AS inout_type,
  if(filled = 'ledger', amount, NULL) AS inout_value
FROM classified
