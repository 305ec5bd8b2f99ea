-- uses: marked_account_values
SELECT uid, coalesce(a.cash_value, 0) AS cash_value, coalesce(a.position_value, 0) AS position_value,
  coalesce(a.total_value, 0) AS total_value
FROM (SELECT uid FROM cash_log UNION SELECT uid FROM position_log)
LEFT JOIN marked_account_values a USING (uid)
