-- Positions and dropouts per gateway named in the latest daily summaries, with its own status.
WITH report AS (
{asset_health_report}
),
items0 AS (
    SELECT
        regexp_replace(gateway_id, '[\p{Cc}\p{Cf}\p{Co}\p{Cs}]|[^\P{Z} ]', '', 'g') AS gateway_id,
        CASE
            WHEN health_check_ms BETWEEN -9223286400000 AND 9223372036854
             AND date_trunc('minute', epoch_ms(health_check_ms) - INTERVAL 3 HOUR)
                 >= TIMESTAMP '2024-01-30 21:00:00' - INTERVAL 30 MINUTE
            THEN 'Sim' ELSE 'Não'
        END AS gateway_connected
    FROM gateways
),
items AS (
    SELECT gateway_id, CASE WHEN bool_or(gateway_connected = 'Sim') THEN 'Sim' ELSE 'Não' END AS gateway_connected
    FROM items0 GROUP BY gateway_id
)
SELECT r.gateway_id, r.positions, r.disconnected, i.gateway_connected
FROM (
    SELECT gateway_id, count(*) AS positions, count(*) FILTER (WHERE connected = 'Não') AS disconnected
    FROM report WHERE gateway_id IS NOT NULL GROUP BY gateway_id
) r LEFT JOIN items i ON i.gateway_id = r.gateway_id
