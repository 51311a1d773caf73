-- Installing user, profile and the user's representative of each active position.
SELECT p.id AS position_id, u.name AS installer, u.profile AS installer_profile,
       ru.name AS installer_representative
FROM positions p
JOIN boards b ON b.id = p.board_id
JOIN assets a ON a.id = b.asset_id
JOIN facilities f ON f.id = a.facility_id
JOIN companies c ON c.id = f.company_id
LEFT JOIN users u ON u.id = b.updated_by
LEFT JOIN representatives ru ON ru.id = u.representative_id
WHERE p.deleted_at IS NULL AND p.visible = TRUE AND b.activator_id IS NOT NULL AND c.skip_metrics = FALSE
