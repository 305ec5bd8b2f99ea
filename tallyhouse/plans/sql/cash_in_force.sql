-- uses: cash_records
SELECT * FROM cash_records QUALIFY row_number() OVER (PARTITION BY uid, ts ORDER BY seq DESC) = 1
