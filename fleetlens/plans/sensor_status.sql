-- Connectivity of each active position: last signal less than 3 h before 2024-01-30 21:00.
WITH s AS (
    SELECT p.id AS position_id, date_trunc('minute', p.last_acquisition_at - INTERVAL 3 HOUR) AS last_signal_at
    FROM positions p
    JOIN boards b ON b.id = p.board_id
    JOIN assets a ON a.id = b.asset_id
    JOIN facilities f ON f.id = a.facility_id
    JOIN companies c ON c.id = f.company_id
    WHERE p.deleted_at IS NULL AND p.visible = TRUE AND b.activator_id IS NOT NULL AND c.skip_metrics = FALSE
)
SELECT position_id, last_signal_at,
       CASE WHEN TIMESTAMP '2024-01-30 21:00:00' - last_signal_at < INTERVAL 3 HOUR THEN 'Sim' ELSE 'Não' END AS connected
FROM s
