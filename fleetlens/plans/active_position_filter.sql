-- Live, visible positions on an activated board of an existing asset,
-- facility and metered company.
SELECT p.id AS position_id, p.board_id, b.asset_id, a.facility_id, f.company_id
FROM positions p
JOIN boards b ON b.id = p.board_id
JOIN assets a ON a.id = b.asset_id
JOIN facilities f ON f.id = a.facility_id
JOIN companies c ON c.id = f.company_id
WHERE p.deleted_at IS NULL AND p.visible = TRUE AND b.activator_id IS NOT NULL AND c.skip_metrics = FALSE
