-- uses: position_records
SELECT * FROM position_records
QUALIFY row_number() OVER (PARTITION BY uid, stock_id, ts ORDER BY seq DESC) = 1
