-- uses: replicate_source_changes
WITH cash_log AS (FROM replicate_source_changes WHERE source_table = 'cash'),
position_log AS (FROM replicate_source_changes WHERE source_table = 'positions'),
quote_log AS (FROM replicate_source_changes WHERE source_table = 'quotes'),
ledger_log AS (FROM replicate_source_changes WHERE source_table = 'ledger')
SELECT uid, cash_value, position_value, total_value, profit_value, asset_points, profit_points
FROM (${backfill_account_tables})
