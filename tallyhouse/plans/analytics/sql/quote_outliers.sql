-- uses: usable_quotes, quotes_in_force, position_records
WITH numbered AS (
  SELECT *, row_number() OVER (PARTITION BY stock_id ORDER BY ts, seq) AS turn FROM usable_quotes
),
medians AS (
  SELECT stock_id, turn,
    if(count(*) OVER recent >= 5, list_sort(list(price) OVER recent), NULL) AS prices
  FROM numbered
  WHERE price > 0
  WINDOW recent AS (PARTITION BY stock_id ORDER BY turn ROWS 20 PRECEDING)
),
priced AS (
  SELECT q.stock_id, q.seq, count(*) AS records
  FROM position_records p ASOF JOIN quotes_in_force q ON p.stock_id = q.stock_id AND p.ts >= q.ts
  WHERE NOT p.is_delete
  GROUP BY ALL
)
SELECT q.stock_id, q.seq, q.ts, q.price,
  (prices[(len(prices) + 1) // 2] + prices[len(prices) // 2 + 1]) / 2 AS usual_price,
  if(q.price <= 0, 'not_positive', 'jump') AS reason, coalesce(records, 0) AS priced_records
FROM numbered q
ASOF LEFT JOIN medians m ON q.stock_id = m.stock_id AND q.turn > m.turn
LEFT JOIN priced p ON q.stock_id = p.stock_id AND q.seq = p.seq
WHERE q.price <= 0 OR abs(q.price - usual_price) > usual_price / 10
