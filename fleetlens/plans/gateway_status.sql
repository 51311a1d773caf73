-- Online status of each gateway item: heartbeat at most 30 min before 2024-01-30 21:00 local.
WITH items AS (
    SELECT
        regexp_replace(gateway_id, '[\p{Cc}\p{Cf}\p{Co}\p{Cs}]|[^\P{Z} ]', '', 'g') AS gateway_id,
        CASE
            WHEN health_check_ms BETWEEN -9223286400000 AND 9223372036854
            THEN date_trunc('minute', epoch_ms(health_check_ms) - INTERVAL 3 HOUR)
        END AS heartbeat_at
    FROM gateways
)
SELECT gateway_id, heartbeat_at,
    CASE WHEN TIMESTAMP '2024-01-30 21:00:00' - heartbeat_at <= INTERVAL 30 MINUTE THEN 'Sim' ELSE 'Não' END AS connected
FROM items
