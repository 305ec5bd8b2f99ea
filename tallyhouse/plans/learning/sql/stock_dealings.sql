SELECT uid, stock_id,
  count(*) OVER (PARTITION BY uid) >= 3
    AND row_number() OVER (PARTITION BY uid ORDER BY min(ts) DESC, stock_id DESC) = 1 AS is_held_out
FROM position_log
WHERE NOT is_delete
GROUP BY uid, stock_id
