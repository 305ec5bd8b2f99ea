-- uses: five_minute_closes
SELECT a.stock_id, a.slot, a.price / b.price AS ratio
FROM five_minute_closes a
JOIN five_minute_closes b ON a.stock_id = b.stock_id AND a.slot = b.slot + 1
