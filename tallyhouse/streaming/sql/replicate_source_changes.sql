-- uses: interpreted_events
SELECT * EXCLUDE (op, before_row, after_row, is_valid) FROM interpreted_events WHERE is_valid
