SELECT DISTINCT
  uid, stock_id, seq, ts, is_delete, if(is_delete, 0, coalesce(quantity, 0)) AS quantity
FROM position_log
