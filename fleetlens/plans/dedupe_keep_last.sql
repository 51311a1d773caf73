-- One row per position: latest occurrence, then highest report_id, NULLs last.
WITH daily AS (
    SELECT report_id, report->>'$.id' AS sid
    FROM summaries
    WHERE CASE WHEN json_valid(report) THEN json_type(report) = 'OBJECT'
                AND report->>'$.type' = 'DAILY' ELSE FALSE END
),
pairs AS (
    SELECT p.id AS position_id, b.asset_id, b.activator_id, d.report_id
    FROM positions p
    JOIN boards b ON b.id = p.board_id
    JOIN assets a ON a.id = b.asset_id
    JOIN facilities f ON f.id = a.facility_id
    JOIN companies c ON c.id = f.company_id
    LEFT JOIN daily d ON d.sid = b.activator_id
    WHERE p.deleted_at IS NULL AND p.visible = TRUE AND b.activator_id IS NOT NULL AND c.skip_metrics = FALSE
),
aged AS (
    SELECT DISTINCT
        o.asset_id AS asset_id,
        strftime(o.created_at - INTERVAL 3 HOUR, '%Y-%m-%d %H:%M:%S') AS created_local,
        d.diagnostic AS diagnostic
    FROM occurrences o
    JOIN assets a ON a.id = o.asset_id AND a.deleted_at IS NULL
    JOIN diagnostics d ON d.occurrence_id = o.id AND d.deleted_at IS NULL
    JOIN (SELECT DISTINCT id, name FROM lookups WHERE kind = 'asset_type') t ON t.id = a.asset_type_id
    WHERE o.closed_at IS NULL
      AND o.deleted_at IS NULL
      AND o.created_at <= TIMESTAMP '2024-01-26 00:00:00'
      AND t.name = 'Luminária Pública'
      AND d.diagnostic = 'Provável defeito na Luminária'
),
enriched AS (
    SELECT pairs.position_id, pairs.asset_id, pairs.report_id,
           aged.created_local AS occurrence_created_local, aged.diagnostic AS occurrence_diagnostic
    FROM pairs LEFT JOIN aged ON aged.asset_id = pairs.asset_id
)
SELECT position_id, report_id, occurrence_created_local FROM enriched
QUALIFY row_number() OVER (PARTITION BY position_id ORDER BY occurrence_created_local DESC NULLS LAST, report_id DESC NULLS LAST) = 1
