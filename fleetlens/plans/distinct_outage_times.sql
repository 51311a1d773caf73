-- Distinct outage minutes of each facility that has a disconnected active position.
WITH pos AS (
    SELECT p.id AS position_id, a.facility_id,
           date_trunc('minute', p.last_acquisition_at - INTERVAL 3 HOUR) AS last_signal_at
    FROM positions p
    JOIN boards b ON b.id = p.board_id
    JOIN assets a ON a.id = b.asset_id
    JOIN facilities f ON f.id = a.facility_id
    JOIN companies c ON c.id = f.company_id
    WHERE p.deleted_at IS NULL AND p.visible = TRUE AND b.activator_id IS NOT NULL AND c.skip_metrics = FALSE
),
outages AS (
    SELECT facility_id, heartbeat_at FROM (
        SELECT
            CASE
                WHEN regexp_full_match(facility_id, '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?')
                 AND TRY_CAST(facility_id AS DOUBLE) = floor(TRY_CAST(facility_id AS DOUBLE))
                THEN CAST(TRY_CAST(facility_id AS DOUBLE) AS BIGINT)
            END AS facility_id,
            CASE
                WHEN health_check_ms BETWEEN -9223286400000 AND 9223372036854
                THEN date_trunc('minute', epoch_ms(health_check_ms) - INTERVAL 3 HOUR)
            END AS heartbeat_at
        FROM gateways
    )
    WHERE facility_id IS NOT NULL AND heartbeat_at IS NOT NULL
      AND heartbeat_at < TIMESTAMP '2024-01-30 21:00:00' - INTERVAL 30 MINUTE
)
, minutes AS (
    SELECT facility_id, list(heartbeat_at ORDER BY heartbeat_at) AS outage_minutes
    FROM (SELECT DISTINCT facility_id, heartbeat_at FROM outages) GROUP BY facility_id
)
SELECT f.facility_id, coalesce(m.outage_minutes, []::TIMESTAMP[]) AS outage_minutes
FROM (SELECT DISTINCT facility_id FROM pos
      WHERE last_signal_at IS NULL OR last_signal_at <= TIMESTAMP '2024-01-30 18:00:00') f
LEFT JOIN minutes m ON m.facility_id = f.facility_id
