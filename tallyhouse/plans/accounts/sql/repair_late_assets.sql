-- uses: minute_closes, on_time_cash, on_time_positions, on_time_quotes
WITH before_repair AS (
  WITH cash_log AS (FROM on_time_cash),
  position_log AS (FROM on_time_positions),
  quote_log AS (FROM on_time_quotes)
  FROM (${minute_closes})
)
SELECT uid, minute_start, b.total_value AS old_total, a.total_value AS new_total
FROM before_repair b FULL JOIN minute_closes a USING (uid, minute_start)
