-- uses: ledger_table
WITH typed AS (
  SELECT *,
    translate(
      trim(coalesce(inout_type, ''), ' '),
      'ABCDEFGHIJKLMNOPQRSTUVWXYZ',
      'abcdefghijklmnopqrstuvwxyz'
    ) AS entry_type,
    make_timestamptz(epoch_ms(ts) // 3600000 * 3600000000) AS hour_start
  FROM ledger_table
)
SELECT ['type_hour', 'type', 'hour', 'all'][grouping(entry_type, hour_start) + 1] AS grain,
  entry_type, hour_start, count(*) AS entries, count(DISTINCT uid) AS users,
  coalesce(sum(greatest(inout_value, 0)), 0) AS paid_in,
  coalesce(sum(greatest(-inout_value, 0)), 0) AS paid_out
FROM typed
GROUP BY CUBE (entry_type, hour_start)
