-- Each active position with every daily report whose id equals its activator id.
WITH daily AS (
    SELECT report_id, report->>'$.id' AS sid
    FROM summaries
    WHERE CASE WHEN json_valid(report) THEN json_type(report) = 'OBJECT'
                AND report->>'$.type' = 'DAILY' ELSE FALSE END
)
SELECT p.id AS position_id, b.activator_id, d.report_id
FROM positions p
JOIN boards b ON b.id = p.board_id
JOIN assets a ON a.id = b.asset_id
JOIN facilities f ON f.id = a.facility_id
JOIN companies c ON c.id = f.company_id
LEFT JOIN daily d ON d.sid = b.activator_id
WHERE p.deleted_at IS NULL AND p.visible = TRUE AND b.activator_id IS NOT NULL AND c.skip_metrics = FALSE
