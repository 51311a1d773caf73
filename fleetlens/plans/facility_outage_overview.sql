-- Gateway items, offline items, outage minutes, dropouts and explained dropouts per facility.
WITH report AS (
{asset_health_report}
),
items AS (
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
),
classified AS (
    SELECT *, (heartbeat_at IS NULL OR heartbeat_at < TIMESTAMP '2024-01-30 21:00:00' - INTERVAL 30 MINUTE) AS offline
    FROM items WHERE facility_id IS NOT NULL
),
g AS (
    SELECT facility_id, count(*) AS gateway_items, count(*) FILTER (WHERE offline) AS offline_items,
           count(DISTINCT heartbeat_at) FILTER (WHERE offline) AS outage_minutes,
           count(*) FILTER (WHERE offline AND heartbeat_at IS NOT NULL) AS reported
    FROM classified GROUP BY facility_id
),
r AS (
    SELECT facility_id, count(*) FILTER (WHERE connected = 'Não') AS disconnected_positions,
           count(*) FILTER (WHERE problem_1 = 'Gateway Offline') AS attributed_positions
    FROM report GROUP BY facility_id
),
keys AS (
    SELECT facility_id FROM r UNION SELECT facility_id FROM g WHERE reported > 0
)
SELECT k.facility_id,
       coalesce(g.gateway_items, 0) AS gateway_items, coalesce(g.offline_items, 0) AS offline_items,
       coalesce(g.outage_minutes, 0) AS outage_minutes,
       coalesce(r.disconnected_positions, 0) AS disconnected_positions,
       coalesce(r.attributed_positions, 0) AS attributed_positions
FROM keys k LEFT JOIN g ON g.facility_id = k.facility_id LEFT JOIN r ON r.facility_id = k.facility_id
