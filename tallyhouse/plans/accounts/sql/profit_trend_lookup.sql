-- uses: profit_trend_job
SELECT request_id, r.uid, count(t.ts) AS points,
  coalesce(list(t.ts ORDER BY t.ts) FILTER (t.ts IS NOT NULL), []) AS point_times,
  coalesce(list(t.profit ORDER BY t.ts) FILTER (t.ts IS NOT NULL), []) AS profits
FROM lookup_requests r
LEFT JOIN profit_trend_job t ON r.uid = t.uid AND t.ts BETWEEN start_ts AND end_ts
WHERE kind = 'profit_trend'
GROUP BY request_id, r.uid
