WITH moments AS (SELECT DISTINCT uid, ts FROM lookup_requests WHERE kind = 'asset')
SELECT request_id, uid, cash_value, position_value, total_value
FROM lookup_requests LEFT JOIN (${marked_moments}) USING (uid, ts)
WHERE kind = 'asset'
