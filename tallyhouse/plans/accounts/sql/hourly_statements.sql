-- uses: profit_history
WITH hours AS (
  SELECT uid, epoch_ms(ts) // 3600000 AS hour, count(*) AS changes,
    arg_max(total_value, version) AS total_value, arg_max(net_inflow, version) AS net_inflow
  FROM profit_history
  GROUP BY ALL
),
grid AS (
  SELECT uid, unnest(generate_series(min(hour), (SELECT max(hour) FROM hours))) AS hour
  FROM hours
  GROUP BY uid
)
SELECT g.uid, make_timestamptz(g.hour * 3600000000) AS hour_start,
  lag(total_value, 1, 0) OVER in_time AS opening_total, total_value AS closing_total,
  net_inflow - lag(net_inflow, 1, 0) OVER in_time AS net_flow,
  closing_total - opening_total - net_flow AS hour_profit,
  if(g.hour = h.hour, h.changes, 0) AS changes
FROM grid g ASOF JOIN hours h ON g.uid = h.uid AND g.hour >= h.hour
WINDOW in_time AS (PARTITION BY g.uid ORDER BY g.hour)
