-- uses: position_records, quotes_in_force, first_quotes
SELECT p.uid, p.stock_id, p.seq, p.ts, p.is_delete, false AS waited, p.quantity, q.price,
  p.quantity * q.price AS position_value
FROM position_records p
ASOF JOIN quotes_in_force q ON p.stock_id = q.stock_id AND p.ts >= q.ts
UNION ALL
SELECT p.uid, p.stock_id, p.seq, q.ts, p.is_delete, true, p.quantity, q.price, p.quantity * q.price
FROM position_records p
JOIN first_quotes q ON p.stock_id = q.stock_id AND p.ts < q.ts
QUALIFY row_number() OVER (PARTITION BY p.uid, p.stock_id ORDER BY p.seq DESC) = 1
