SELECT DISTINCT stock_id, price, seq, ts FROM quote_log WHERE NOT is_delete AND price IS NOT NULL
