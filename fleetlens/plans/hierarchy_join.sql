-- Names along the ownership chain and code-table names of each active position.
WITH lk AS (SELECT DISTINCT kind, id, name FROM lookups)
SELECT
    p.id AS position_id, c.name AS company, c.id AS company_id, f.name AS facility, f.id AS facility_id,
    a.name AS asset, a.id AS asset_id, p.name AS position_name, r.name AS representative,
    sec.name AS sector, sat.name AS asset_type, st.name AS sensor_type, st.id AS sensor_type_id,
    bt.id AS board_type_id, p.acquisition_count, p.last_acquisition_at, p.battery_voltage
FROM positions p
JOIN boards b ON b.id = p.board_id
JOIN assets a ON a.id = b.asset_id
JOIN facilities f ON f.id = a.facility_id
JOIN companies c ON c.id = f.company_id
LEFT JOIN representatives r ON r.id = c.representative_id
LEFT JOIN lk sec ON sec.kind = 'sector' AND sec.id = a.sector_id
LEFT JOIN lk sat ON sat.kind = 'sys_asset_type' AND sat.id = a.sys_asset_type_id
LEFT JOIN lk st ON st.kind = 'sensor_type' AND st.id = p.sensor_type_id
LEFT JOIN lk bt ON bt.kind = 'board_type' AND bt.id = b.board_type_id
WHERE p.deleted_at IS NULL AND p.visible = TRUE AND b.activator_id IS NOT NULL AND c.skip_metrics = FALSE
