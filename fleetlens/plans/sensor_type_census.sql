-- Reported and connected positions per final sensor type.
WITH report AS (
{asset_health_report}
)
SELECT sensor_type, count(*) AS positions, count(*) FILTER (WHERE connected = 'Sim') AS connected
FROM report GROUP BY sensor_type
