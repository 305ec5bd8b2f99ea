-- uses: cash_records
WITH periods AS (
  SELECT uid, cash_value, epoch_ms(ts) AS since,
    epoch_ms(coalesce(lead(ts) OVER (PARTITION BY uid ORDER BY ts, seq), max(ts) OVER ())) AS until
  FROM cash_records
),
daily AS (
  SELECT *, least(until, (day + 1) * 86400000) - greatest(since, day * 86400000) AS held
  FROM (SELECT *, unnest(generate_series(since // 86400000, until // 86400000)) AS day FROM periods)
)
SELECT uid, DATE '1970-01-01' + CAST(day AS INTEGER) AS balance_date,
  CAST(sum(held) AS BIGINT) AS covered_ms, sum(cash_value * held) / sum(held) AS average_cash,
  sum(greatest(-cash_value, 0) * held) / sum(held) AS average_debit
FROM daily
WHERE held > 0
GROUP BY uid, day
