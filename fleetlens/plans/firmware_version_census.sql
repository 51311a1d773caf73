-- Vibration sensors per company, version and normalised firmware.
WITH report AS (
{asset_health_report}
)
SELECT company_id, version, firmware, count(*) AS positions
FROM report WHERE sensor_type = 'Vibração e temperatura' GROUP BY company_id, version, firmware
