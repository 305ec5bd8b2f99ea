-- uses: price_position_changes
SELECT uid, stock_id, quantity, seq, ts, is_delete, price, position_value
FROM price_position_changes
