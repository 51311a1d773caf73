-- Distinct (asset, local creation second, diagnosis) over all live occurrence rows.
SELECT DISTINCT
    o.asset_id AS asset_id,
    strftime(o.created_at - INTERVAL 3 HOUR, '%Y-%m-%d %H:%M:%S') AS created_local,
    d.diagnostic AS diagnostic
FROM occurrences o
JOIN assets a ON a.id = o.asset_id AND a.deleted_at IS NULL
LEFT JOIN diagnostics d ON d.occurrence_id = o.id AND d.deleted_at IS NULL
