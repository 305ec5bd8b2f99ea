SELECT DISTINCT uid, seq, ts, is_delete, if(is_delete, 0, coalesce(cash_value, 0)) AS cash_value
FROM cash_log
