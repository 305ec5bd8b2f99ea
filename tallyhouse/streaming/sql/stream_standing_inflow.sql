-- uses: ledger_table
SELECT uid, count(*) AS entries, coalesce(sum(inout_value), 0) AS net_inflow
FROM ledger_table
WHERE uid IS NOT NULL
GROUP BY uid
