-- Link to each position's page.
SELECT id AS position_id, 'https://fleet.example/positions/' || CAST(id AS VARCHAR) || '?tab=global' AS link
FROM positions
