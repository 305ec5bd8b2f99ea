-- uses: cash_records, position_records, stream_throttle_quotes
WITH effective AS (
  SELECT * FROM (
    SELECT uid, stock_id, seq, epoch_ms(ts) AS ms, is_delete, quantity FROM position_records
    UNION ALL
    SELECT uid, NULL, seq, epoch_ms(ts), is_delete, cash_value FROM cash_records
  )
  QUALIFY NOT (is_delete AND lag(is_delete, 1, true) OVER (PARTITION BY uid, stock_id ORDER BY seq))
),
gaps AS (
  SELECT *, ms - lag(ms) OVER (PARTITION BY uid, stock_id ORDER BY ms) AS gap FROM effective
),
bursts AS (
  SELECT *, count(*) FILTER (gap > 1000) OVER (PARTITION BY uid, stock_id ORDER BY ms) AS burst
  FROM gaps
),
settled AS (
  SELECT uid, stock_id, max(ms) + 1000 AS stamp, arg_max(quantity, seq) AS quantity
  FROM bursts
  GROUP BY uid, stock_id, burst
),
prices AS (SELECT stock_id, epoch_ms(ts) AS stamp, price FROM stream_throttle_quotes),
valued AS (
  SELECT uid, stock_id, stamp, 1 AS precedence, quantity AS amount
  FROM settled
  WHERE stock_id IS NULL
  UNION ALL
  SELECT uid, s.stock_id, s.stamp, 1, quantity * price
  FROM settled s ASOF JOIN prices q ON s.stock_id = q.stock_id AND s.stamp >= q.stamp
  UNION ALL
  SELECT uid, s.stock_id, q.stamp, 0, arg_max(quantity, s.stamp) * q.price
  FROM settled s
  JOIN (FROM prices QUALIFY stamp = min(stamp) OVER (PARTITION BY stock_id)) q
    ON s.stock_id = q.stock_id AND s.stamp < q.stamp
  GROUP BY uid, s.stock_id, q.stamp, q.price
),
spans AS (
  SELECT *, lead(stamp) OVER (PARTITION BY uid, stock_id ORDER BY stamp, precedence) AS until
  FROM valued
),
ends AS (
  SELECT uid, stamp FROM valued
  QUALIFY coalesce(lead(stamp) OVER (PARTITION BY uid ORDER BY stamp) - stamp > 10000, true)
)
SELECT e.uid, make_timestamptz((e.stamp + 10000) * 1000) AS ts,
  sum(if(stock_id IS NULL, amount, 0)) AS cash_value,
  sum(if(stock_id IS NULL, 0, amount)) AS position_value,
  sum(amount) AS total_value
FROM ends e
JOIN spans s ON e.uid = s.uid AND s.stamp <= e.stamp AND coalesce(s.until > e.stamp, true)
GROUP BY e.uid, e.stamp
