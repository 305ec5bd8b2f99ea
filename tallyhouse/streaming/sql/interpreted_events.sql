WITH taken AS (SELECT DISTINCT *, if(op = 'd', before_row, after_row) AS r FROM change_feed)
SELECT source_table, seq, ts, op = 'd' AS is_delete,
  if(source_table = 'ledger', r.id, NULL) AS id,
  if(source_table IN ('cash', 'positions') OR source_table = 'ledger' AND op <> 'd', r.uid, NULL)
    AS uid,
  if(source_table IN ('positions', 'quotes'), r.stock_id, NULL) AS stock_id,
  if(source_table = 'cash' AND op <> 'd', r.cash_value, NULL) AS cash_value,
  if(source_table = 'positions' AND op <> 'd', r.quantity, NULL) AS quantity,
  if(source_table = 'quotes' AND op <> 'd', r.price, NULL) AS price,
  if(source_table = 'ledger' AND op <> 'd', r.inout_type, NULL) AS inout_type,
  if(source_table = 'ledger' AND op <> 'd', r.inout_value, NULL) AS inout_value,
  op, before_row, after_row,
  op IN ('r', 'c', 'u', 'd') AND CASE source_table
    WHEN 'cash' THEN r.uid IS NOT NULL
    WHEN 'positions' THEN r.uid IS NOT NULL AND r.stock_id IS NOT NULL
    WHEN 'quotes' THEN r.stock_id IS NOT NULL
    WHEN 'ledger' THEN r.id IS NOT NULL
    ELSE false
  END AS is_valid
FROM taken
