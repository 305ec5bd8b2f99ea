SELECT DISTINCT * FROM trade_journal
WHERE uid IS NOT NULL AND stock_id IS NOT NULL AND quantity IS NOT NULL
