-- uses: cash_table, position_table, quote_table, post_ledger_calls
-- The records that the calls write. Of the ledger's only each entry's last, which is all that counts.
WITH prices AS (
  SELECT stock_id, price, ts, row_number() OVER (ORDER BY ts, call_id) AS turn
  FROM (SELECT DISTINCT * FROM quote_calls)
  WHERE length(stock_id) <= 128 AND price IS NOT NULL
),
trades AS (
  SELECT t.*, coalesce(p.price, q.price) AS paid, row_number() OVER (ORDER BY t.ts, trade_id) AS turn
  FROM (SELECT DISTINCT * FROM trade_calls) t
  ASOF LEFT JOIN (FROM prices QUALIFY turn = max(turn) OVER (PARTITION BY stock_id, ts)) p
    ON t.stock_id = p.stock_id AND t.ts >= p.ts
  LEFT JOIN quote_table q ON q.stock_id = t.stock_id
  WHERE uid IS NOT NULL AND quantity IS NOT NULL AND paid IS NOT NULL
)
SELECT * EXCLUDE (turn), (1::HUGEINT << 64) + turn AS seq, false AS is_delete
FROM (
  SELECT 'quotes' AS log_name, * FROM prices
  UNION ALL BY NAME
  SELECT 'cash' AS log_name, uid, t.ts, turn,
    coalesce(c.cash_value, 0) - sum(quantity * paid) OVER (PARTITION BY uid ORDER BY turn)
      AS cash_value
  FROM trades t JOIN cash_table c USING (uid)
  UNION ALL BY NAME
  SELECT 'positions' AS log_name, uid, stock_id, t.ts, turn,
    coalesce(p.quantity, 0) + sum(t.quantity) OVER (PARTITION BY uid, stock_id ORDER BY turn)
      AS quantity
  FROM trades t JOIN position_table p USING (uid, stock_id)
  UNION ALL BY NAME
  SELECT 'ledger' AS log_name, id, uid, inout_value, 0 AS turn FROM post_ledger_calls
)
