-- For each offset, the median time of the five before it in its stretch of a log partition.
WITH offsets AS (
  SELECT feed, log_partition, seq, max(ts) AS ts
  FROM (
    SELECT 'cash' AS feed, log_partition, seq, ts FROM cash_log
    UNION ALL SELECT 'positions', log_partition, seq, ts FROM position_log
    UNION ALL SELECT 'quotes', log_partition, seq, ts FROM quote_log
  )
  GROUP BY ALL
),
witnessed AS (
  SELECT *, list_sort(list(ts) OVER (
    PARTITION BY feed, log_partition, floor(seq / 1048576) ORDER BY seq
    ROWS BETWEEN 5 PRECEDING AND 1 PRECEDING
  )) AS times
  FROM offsets
)
SELECT feed, log_partition, seq, times[(len(times) + 1) // 2] AS clock FROM witnessed
