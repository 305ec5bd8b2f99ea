SELECT DISTINCT id, uid, coalesce(inout_value, 0) AS inout_value, seq, ts
FROM ledger_log
WHERE NOT is_delete AND uid IS NOT NULL
