-- Reported positions per company representative and installer class.
WITH report AS (
{asset_health_report}
)
SELECT representative, installed_by, count(*) AS positions FROM report GROUP BY representative, installed_by
