-- Reported, connected, disconnected and gateway-explained positions per company.
WITH report AS (
{asset_health_report}
)
SELECT company_id, any_value(company) AS company, count(*) AS positions,
       count(*) FILTER (WHERE connected = 'Sim') AS connected,
       count(*) FILTER (WHERE connected = 'Não') AS disconnected,
       count(*) FILTER (WHERE problem_1 = 'Gateway Offline') AS gateway_offline
FROM report GROUP BY company_id
