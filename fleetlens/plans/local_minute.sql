-- Local activation and last-signal minutes of each position.
SELECT p.id AS position_id,
       date_trunc('minute', b.updated_at - INTERVAL 3 HOUR) AS activated_at,
       date_trunc('minute', p.last_acquisition_at - INTERVAL 3 HOUR) AS last_signal_at
FROM positions p LEFT JOIN boards b ON b.id = p.board_id
