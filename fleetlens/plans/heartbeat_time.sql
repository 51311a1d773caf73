-- Local heartbeat minute of each gateway item.
SELECT
    gateway_id,
    CASE
        WHEN health_check_ms BETWEEN -9223286400000 AND 9223372036854
        THEN date_trunc('minute', epoch_ms(health_check_ms) - INTERVAL 3 HOUR)
    END AS heartbeat_at
FROM gateways
