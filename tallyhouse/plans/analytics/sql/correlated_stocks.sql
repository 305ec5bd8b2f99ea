-- uses: five_minute_ratios
WITH pairs AS (
  SELECT a.stock_id, b.stock_id AS peer_id, corr(ln(a.ratio), ln(b.ratio)) AS correlation,
    count(*) AS common_windows
  FROM five_minute_ratios a
  JOIN five_minute_ratios b ON a.slot = b.slot AND a.stock_id <> b.stock_id
  GROUP BY a.stock_id, b.stock_id
  HAVING count(*) >= 20 AND min(a.ratio) < max(a.ratio) AND min(b.ratio) < max(b.ratio)
)
SELECT stock_id,
  CAST(row_number() OVER (
    PARTITION BY stock_id ORDER BY round(correlation, 9) DESC, peer_id
  ) AS INTEGER) AS place,
  peer_id, correlation, common_windows
FROM pairs
QUALIFY place <= 5
