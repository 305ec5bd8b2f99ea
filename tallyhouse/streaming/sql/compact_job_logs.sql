-- uses: replicate_source_changes
WITH cash_log AS (FROM replicate_source_changes WHERE source_table = 'cash'),
position_log AS (FROM replicate_source_changes WHERE source_table = 'positions'),
quote_log AS (FROM replicate_source_changes WHERE source_table = 'quotes'),
ledger_log AS (FROM replicate_source_changes WHERE source_table = 'ledger'),
records (log_name, row_key, seq, ts, is_delete, amount) AS (
  SELECT 'cash', uid::VARCHAR, seq, ts, is_delete, cash_value FROM cash_log
  UNION ALL SELECT 'positions', uid || '-' || stock_id, seq, ts, is_delete, quantity FROM position_log
  UNION ALL SELECT 'quotes', stock_id, seq, ts, is_delete, price FROM quote_log
  UNION ALL SELECT 'ledger', id::VARCHAR, seq, ts, is_delete, inout_value FROM ledger_log
  UNION ALL SELECT 'asset', uid::VARCHAR, epoch_ms(ts), ts, false, total_value FROM (${user_asset_job})
  UNION ALL
  SELECT 'profit', uid::VARCHAR, epoch_ms(ts), ts, false, profit_value FROM (${user_profit_job})
)
SELECT * EXCLUDE (seq) FROM records QUALIFY seq = max(seq) OVER (PARTITION BY log_name, row_key)
