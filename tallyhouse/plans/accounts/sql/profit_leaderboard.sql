-- uses: account_values, net_inflow
SELECT board,
  CAST(row_number() OVER (PARTITION BY board ORDER BY way * round(profit_value, 6), uid) AS INTEGER)
    AS place,
  uid, profit_value, coalesce(i.net_inflow, 0) AS net_inflow
FROM (SELECT *, unnest(['top', 'bottom']) AS board, unnest([-1, 1]) AS way FROM account_values)
LEFT JOIN net_inflow i USING (uid)
QUALIFY place <= 100
