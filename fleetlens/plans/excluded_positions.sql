-- Positions left out of the report with the first failing check.
SELECT position_id, reason FROM (
    SELECT
        p.id AS position_id,
        CASE
            WHEN p.deleted_at IS NOT NULL THEN 'deleted'
            WHEN p.visible IS NOT TRUE THEN 'hidden'
            WHEN b.id IS NULL THEN 'no board'
            WHEN b.activator_id IS NULL THEN 'not activated'
            WHEN a.id IS NULL THEN 'no asset'
            WHEN f.id IS NULL THEN 'no facility'
            WHEN c.id IS NULL THEN 'no company'
            WHEN c.skip_metrics IS NOT FALSE THEN 'metrics skipped'
        END AS reason
    FROM positions p
    LEFT JOIN boards b ON b.id = p.board_id
    LEFT JOIN assets a ON a.id = b.asset_id
    LEFT JOIN facilities f ON f.id = a.facility_id
    LEFT JOIN companies c ON c.id = f.company_id
) WHERE reason IS NOT NULL
