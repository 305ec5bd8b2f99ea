-- uses: quote_table
SELECT DISTINCT t.*, q.price
FROM trade_calls t JOIN quote_table q USING (stock_id)
WHERE uid IS NOT NULL AND quantity IS NOT NULL AND price IS NOT NULL
