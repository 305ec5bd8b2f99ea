-- uses: asset_history, counted_ledger_records
WITH changes AS (
  SELECT *, row_number() OVER (PARTITION BY uid ORDER BY ts, id NULLS FIRST, seq) AS version
  FROM (
    SELECT uid, id, seq, ts, inout_value AS amount FROM counted_ledger_records
    UNION ALL
    SELECT uid, NULL, version, ts, total_value FROM asset_history
  )
),
spans AS (
  SELECT uid, id, amount, version AS since,
    coalesce(
      lead(version) OVER (PARTITION BY uid, id ORDER BY version),
      max(version) OVER (PARTITION BY uid) + 1
    ) AS until
  FROM changes
)
SELECT uid, version, ts,
  sum(if(s.id IS NULL, s.amount, 0)) AS total_value,
  sum(if(s.id IS NULL, 0, s.amount)) AS net_inflow,
  total_value - net_inflow AS profit_value
FROM changes
JOIN (SELECT *, unnest(range(since, until)) AS version FROM spans) s USING (uid, version)
GROUP BY uid, version, ts
