-- uses: usable_quotes
SELECT * FROM usable_quotes QUALIFY row_number() OVER (PARTITION BY stock_id ORDER BY ts, seq) = 1
