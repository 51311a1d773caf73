-- One row per offline item with facility and heartbeat: its minute as text.
WITH items AS (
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
SELECT facility_id, strftime(heartbeat_at, '%Y-%m-%d %H:%M') AS outage_time
FROM items
WHERE facility_id IS NOT NULL AND heartbeat_at IS NOT NULL
  AND heartbeat_at < TIMESTAMP '2024-01-30 21:00:00' - INTERVAL 30 MINUTE
