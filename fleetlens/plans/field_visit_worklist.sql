-- Per facility: unexplained dropouts, devices with run-out batteries, offline gateways and aged street-light faults.
WITH report AS (
{asset_health_report}
),
work AS (
    SELECT facility_id, 'silent' AS kind, CAST(position_id AS VARCHAR) AS item
    FROM report WHERE connected = 'Não' AND problem_1 = 'Normal'
    UNION ALL
    SELECT DISTINCT facility_id, 'battery', activator_id
    FROM report
    WHERE battery_forecast_at < TIMESTAMP '2024-01-30 21:00:00' AND battery_forecast_at <> TIMESTAMP '1969-12-31 21:00:00'
    UNION ALL
    SELECT DISTINCT
        CASE
            WHEN regexp_full_match(facility_id, '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?')
             AND TRY_CAST(facility_id AS DOUBLE) = floor(TRY_CAST(facility_id AS DOUBLE))
            THEN CAST(TRY_CAST(facility_id AS DOUBLE) AS BIGINT)
        END,
        'gateway',
        regexp_replace(gateway_id, '[\p{Cc}\p{Cf}\p{Co}\p{Cs}]|[^\P{Z} ]', '', 'g')
    FROM gateways
    WHERE gateway_id IS NOT NULL
      AND (health_check_ms IS NULL
        OR health_check_ms NOT BETWEEN -9223286400000 AND 9223372036854
        OR date_trunc('minute', epoch_ms(health_check_ms) - INTERVAL 3 HOUR) < TIMESTAMP '2024-01-30 20:30:00')
    UNION ALL
    SELECT facility_id, 'fault', created
    FROM (
        SELECT DISTINCT a.id, a.facility_id, strftime(o.created_at - INTERVAL 3 HOUR, '%Y-%m-%d %H:%M:%S') AS created
        FROM occurrences o
        JOIN assets a ON a.id = o.asset_id AND a.deleted_at IS NULL
        JOIN diagnostics d ON d.occurrence_id = o.id AND d.deleted_at IS NULL
        JOIN lookups t ON t.kind = 'asset_type' AND t.id = a.asset_type_id
        WHERE o.closed_at IS NULL
          AND o.deleted_at IS NULL
          AND o.created_at <= TIMESTAMP '2024-01-26 00:00:00'
          AND t.name = 'Luminária Pública'
          AND d.diagnostic = 'Provável defeito na Luminária'
    )
)
SELECT
    w.facility_id,
    any_value(f.name) AS facility,
    any_value(c.name) AS company,
    count(*) FILTER (kind = 'silent') AS silent_positions,
    count(*) FILTER (kind = 'battery') AS empty_batteries,
    count(*) FILTER (kind = 'gateway') AS offline_gateways,
    count(*) FILTER (kind = 'fault') AS aged_faults
FROM work w
LEFT JOIN (SELECT DISTINCT id, name, company_id FROM facilities) f ON f.id = w.facility_id
LEFT JOIN (SELECT DISTINCT id, name FROM companies) c ON c.id = f.company_id
WHERE w.facility_id IS NOT NULL
GROUP BY w.facility_id
