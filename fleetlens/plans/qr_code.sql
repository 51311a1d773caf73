-- Last six characters of each board's activator id.
SELECT id AS board_id, right(activator_id, 6) AS qr_code FROM boards
