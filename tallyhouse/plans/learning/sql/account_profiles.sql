-- uses: cash_records
SELECT uid,
  (SELECT count(DISTINCT trade_id) FROM trade_journal t WHERE t.uid = c.uid) AS trades,
  (SELECT count(DISTINCT stock_id) FROM position_log p WHERE p.uid = c.uid) AS stocks,
  peak_cash, peak_debt
FROM (
  SELECT uid, greatest(max(cash_value), 0) AS peak_cash, greatest(-min(cash_value), 0) AS peak_debt
  FROM cash_records
  GROUP BY uid
) c
