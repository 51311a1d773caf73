-- Gateway items whose heartbeat is missing or more than 30 minutes old.
WITH items AS (
    SELECT
        regexp_replace(gateway_id, '[\p{Cc}\p{Cf}\p{Co}\p{Cs}]|[^\P{Z} ]', '', 'g') AS gateway_id,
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
SELECT gateway_id, facility_id, heartbeat_at
FROM items
WHERE heartbeat_at IS NULL OR heartbeat_at < TIMESTAMP '2024-01-30 21:00:00' - INTERVAL 30 MINUTE
