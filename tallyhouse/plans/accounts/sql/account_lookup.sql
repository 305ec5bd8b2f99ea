-- uses: account_values
SELECT request_id, kind, uid,
  if(kind = 'asset', a.cash_value, NULL) AS cash_value,
  if(kind = 'asset', a.position_value, NULL) AS position_value,
  if(kind = 'asset', a.total_value, NULL) AS total_value,
  if(kind = 'profit', a.profit_value, NULL) AS profit_value
FROM lookup_requests LEFT JOIN account_values a USING (uid)
WHERE kind IN ('asset', 'profit')
