-- The published report read back: the same rows as the report.
{asset_health_report}
