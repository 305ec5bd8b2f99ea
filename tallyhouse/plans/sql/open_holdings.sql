-- uses: position_table
SELECT uid, stock_id, quantity, ts FROM position_table WHERE quantity <> 0
