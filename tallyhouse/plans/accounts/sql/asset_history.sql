-- uses: cash_records, price_position_changes
WITH changes AS (
  SELECT *, row_number() OVER (PARTITION BY uid ORDER BY ts, stock_id NULLS FIRST, seq) AS version
  FROM (
    SELECT uid, stock_id, seq, ts, position_value AS amount FROM price_position_changes
    UNION ALL
    SELECT uid, NULL, seq, ts, cash_value FROM cash_records
  )
),
spans AS (
  SELECT uid, stock_id, amount, version AS since,
    coalesce(
      lead(version) OVER (PARTITION BY uid, stock_id ORDER BY version),
      max(version) OVER (PARTITION BY uid) + 1
    ) AS until
  FROM changes
)
SELECT uid, version, ts,
  sum(if(s.stock_id IS NULL, s.amount, 0)) AS cash_value,
  sum(if(s.stock_id IS NULL, 0, s.amount)) AS position_value,
  sum(s.amount) AS total_value
FROM changes
JOIN (SELECT *, unnest(range(since, until)) AS version FROM spans) s USING (uid, version)
GROUP BY uid, version, ts
