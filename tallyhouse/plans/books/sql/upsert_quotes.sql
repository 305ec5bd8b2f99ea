-- uses: quote_table
WITH called AS (
  SELECT stock_id, arg_max(price, (ts, call_id)) AS price FROM quote_calls
  WHERE price IS NOT NULL AND length(stock_id) <= 128
  GROUP BY stock_id
)
SELECT stock_id, coalesce(c.price, q.price) AS price, q.price AS old_price,
  CASE WHEN q.seq IS NULL THEN 'inserted' WHEN c.price IS NULL THEN 'kept' ELSE 'updated' END
    AS outcome
FROM quote_table q FULL JOIN called c USING (stock_id)
