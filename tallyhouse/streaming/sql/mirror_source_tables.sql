-- uses: replicate_source_changes
SELECT * EXCLUDE (is_delete) FROM replicate_source_changes
QUALIFY NOT is_delete
  AND seq = max(seq) OVER (PARTITION BY source_table, coalesce(id, uid), stock_id)
