SELECT *, min(ts) OVER (PARTITION BY id) AS first_ts FROM ledger_log
QUALIFY row_number() OVER (PARTITION BY id ORDER BY seq DESC) = 1 AND NOT is_delete
