-- uses: position_records, complete_trades
WITH ends AS (
  SELECT uid, stock_id, arg_min(quantity, seq) AS opening, arg_max(quantity, seq) AS closing,
    arg_min(ts, seq) AS opened_at
  FROM position_records
  GROUP BY uid, stock_id
),
joined AS (
  SELECT uid, stock_id, coalesce(opening, 0) AS first_quantity,
    coalesce(closing, 0) AS last_quantity, if(ts <= opened_at, NULL, quantity) AS counted
  FROM ends FULL JOIN complete_trades USING (uid, stock_id)
)
SELECT uid, stock_id, first_quantity, last_quantity, count(counted) AS trades,
  coalesce(sum(counted), 0) AS traded, last_quantity - first_quantity - traded AS unexplained
FROM joined
GROUP BY uid, stock_id, first_quantity, last_quantity
HAVING abs(unexplained) > 0.0001
