WITH records AS (
  SELECT *, max(ts) OVER by_key AS effective,
    is_delete OR lag(is_delete, 1, true) OVER by_key
      OR quantity IS DISTINCT FROM lag(quantity) OVER by_key AS opens
  FROM (SELECT DISTINCT * FROM position_log)
  WINDOW by_key AS (PARTITION BY uid, stock_id ORDER BY seq)
),
runs AS (
  SELECT *, count(*) FILTER (opens) OVER by_key AS run, lead(effective) OVER by_key AS replaced_at
  FROM records
  WINDOW by_key AS (PARTITION BY uid, stock_id ORDER BY seq)
)
SELECT uid, stock_id, min(seq) AS first_seq, quantity, min(effective) AS valid_from,
  arg_max_null(replaced_at, seq) AS valid_to, count(*) AS records
FROM runs
WHERE NOT is_delete
GROUP BY uid, stock_id, run, quantity
