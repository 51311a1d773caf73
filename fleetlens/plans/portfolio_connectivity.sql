-- Companies, positions, dropouts and explained dropouts per portfolio.
WITH report AS (
{asset_health_report}
)
SELECT portfolio, count(DISTINCT company_id) AS companies, count(*) AS positions,
       count(*) FILTER (WHERE connected = 'Não') AS disconnected,
       count(*) FILTER (WHERE problem_1 = 'Gateway Offline') AS gateway_offline
FROM report GROUP BY portfolio
