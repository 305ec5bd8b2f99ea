WITH records AS (
  SELECT uid, epoch_ms(ts) AS ms FROM cash_log
  UNION ALL SELECT uid, epoch_ms(ts) FROM position_log
  UNION ALL SELECT NULL, epoch_ms(ts) FROM quote_log
),
moments AS (
  SELECT uid,
    make_timestamptz(1000 * unnest(generate_series(
      (min(ms) + 59999) // 60000 * 60000, (SELECT max(ms) FROM records), 60000
    ))) AS ts
  FROM records
  WHERE uid IS NOT NULL
  GROUP BY uid
)
FROM (${marked_moments})
