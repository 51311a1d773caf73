-- Disconnected positions that no gateway outage explains, with hours of silence.
WITH report AS (
{asset_health_report}
)
SELECT position_id, company_id, facility_id, last_signal_at,
       date_diff('second', last_signal_at, TIMESTAMP '2024-01-30 21:00:00') / 3600.0 AS silent_hours
FROM report WHERE connected = 'Não' AND problem_1 = 'Normal'
