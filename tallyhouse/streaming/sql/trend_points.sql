-- The trend of a table "changes" (uid, ms, seq, value), which the including statement provides.
WITH remembered AS (
  SELECT uid, ms, arg_max(value, seq) AS value
  FROM (FROM changes QUALIFY seq = max(seq) OVER (PARTITION BY uid ORDER BY ms, seq))
  GROUP BY uid, ms
),
ticks AS (
  SELECT uid, unnest(generate_series(min(ms) + 60000, (SELECT max(ms) FROM changes), 60000)) AS ms
  FROM changes
  GROUP BY uid
),
emitted AS (
  SELECT uid, ms AS ts, value, ms, false AS is_tick, seq FROM changes
  UNION ALL
  SELECT t.uid, t.ms // 60000 * 60000, r.value, t.ms, true, 0
  FROM ticks t ASOF JOIN remembered r ON t.uid = r.uid AND t.ms >= r.ms
  WHERE t.ms - r.ms > 0
)
SELECT uid, ts, value FROM emitted
QUALIFY row_number() OVER (PARTITION BY uid, ts ORDER BY ms DESC, is_tick DESC, seq DESC) = 1
