-- uses: usable_quotes
SELECT stock_id, price FROM usable_quotes
QUALIFY row_number() OVER (PARTITION BY stock_id ORDER BY seq DESC) = 1
