-- Occurrences of live assets with each live diagnosis and the asset type name.
SELECT
    o.id AS occurrence_id, o.asset_id AS asset_id, o.created_at, o.closed_at, o.deleted_at,
    d.diagnostic, t.name AS asset_type
FROM occurrences o
JOIN assets a ON a.id = o.asset_id AND a.deleted_at IS NULL
LEFT JOIN diagnostics d ON d.occurrence_id = o.id AND d.deleted_at IS NULL
LEFT JOIN (SELECT DISTINCT id, name FROM lookups WHERE kind = 'asset_type') t ON t.id = a.asset_type_id
