-- Whole days from local activation to local last signal, negatives as 0.
WITH s AS (
    SELECT p.id AS position_id,
           date_trunc('minute', b.updated_at - INTERVAL 3 HOUR) AS act,
           date_trunc('minute', p.last_acquisition_at - INTERVAL 3 HOUR) AS ls
    FROM positions p
    JOIN boards b ON b.id = p.board_id
    JOIN assets a ON a.id = b.asset_id
    JOIN facilities f ON f.id = a.facility_id
    JOIN companies c ON c.id = f.company_id
    WHERE p.deleted_at IS NULL AND p.visible = TRUE AND b.activator_id IS NOT NULL AND c.skip_metrics = FALSE
)
SELECT position_id,
       CASE WHEN act IS NOT NULL AND ls IS NOT NULL
            THEN CAST(greatest(floor(date_diff('minute', act, ls) / 1440.0), 0) AS BIGINT) END AS service_life_days
FROM s
