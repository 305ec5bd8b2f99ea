-- uses: position_records, first_quotes
WITH waiting AS (
  SELECT p.*, q.ts AS first_quote_ts,
    p.seq = max(p.seq) OVER (PARTITION BY uid, stock_id) AS is_last
  FROM position_records p LEFT JOIN first_quotes q USING (stock_id)
  WHERE q.ts IS NULL OR p.ts < q.ts
)
SELECT stock_id, first_quote_ts, count(*) AS waiting_records, count(DISTINCT uid) AS waiting_users,
  sum(quantity) FILTER (is_last) AS waiting_quantity,
  epoch_ms(first_quote_ts) - epoch_ms(min(ts)) AS longest_wait_ms
FROM waiting
GROUP BY stock_id, first_quote_ts
