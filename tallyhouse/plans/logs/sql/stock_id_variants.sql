WITH mentions AS (
  SELECT stock_id, 'position' AS used_in FROM (SELECT DISTINCT * FROM position_log)
  UNION ALL SELECT stock_id, 'quote' FROM (SELECT DISTINCT * FROM quote_log)
  UNION ALL SELECT stock_id, 'trade' FROM (SELECT DISTINCT * FROM trade_journal)
),
folded AS (
  SELECT *,
    translate(trim(stock_id, ' '), 'abcdefghijklmnopqrstuvwxyz', 'ABCDEFGHIJKLMNOPQRSTUVWXYZ')
      AS folded_id
  FROM mentions
  WHERE stock_id IS NOT NULL
)
SELECT stock_id, folded_id, count(*) OVER (PARTITION BY folded_id) AS spellings,
  count(*) FILTER (used_in = 'position') AS position_records,
  count(*) FILTER (used_in = 'quote') AS quote_records,
  count(*) FILTER (used_in = 'trade') AS trades
FROM folded
GROUP BY stock_id, folded_id
QUALIFY spellings > 1
