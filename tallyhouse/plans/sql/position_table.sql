SELECT * FROM position_log
QUALIFY row_number() OVER (PARTITION BY uid, stock_id ORDER BY seq DESC) = 1 AND NOT is_delete
