-- Open, live street-light occurrences diagnosed as a light defect, created at
-- or before 2024-01-26 00:00:00, distinct per asset, local second and diagnosis.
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
