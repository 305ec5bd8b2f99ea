SELECT * FROM cash_log
QUALIFY row_number() OVER (PARTITION BY uid ORDER BY seq DESC) = 1 AND NOT is_delete
