SELECT id, make_timestamptz((slot + 1) * 1000000) AS ts, uid, inout_type, inout_value, seq,
  count(*) OVER same_slot AS records
FROM (
  SELECT DISTINCT *, epoch_ms(ts) // 1000 AS slot FROM ledger_log
  WHERE NOT is_delete AND uid IS NOT NULL
)
WINDOW same_slot AS (PARTITION BY id, slot)
QUALIFY seq = max(seq) OVER same_slot
