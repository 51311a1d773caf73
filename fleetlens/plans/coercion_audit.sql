-- Per numeric summary field: rows with text and rows whose text is unreadable.
WITH f AS (
    SELECT
        CASE WHEN json_valid(report) THEN CASE WHEN json_type(report) = 'OBJECT' THEN report->>'$.initialBatteryVoltage' END END AS "initialBatteryVoltage",
        CASE WHEN json_valid(report) THEN CASE WHEN json_type(report) = 'OBJECT' THEN report->>'$.temperature' END END AS "temperature",
        CASE WHEN json_valid(report) THEN CASE WHEN json_type(report) = 'OBJECT' THEN report->>'$.batteryConsumption' END END AS "batteryConsumption",
        CASE WHEN json_valid(report) THEN CASE WHEN json_type(report) = 'OBJECT' THEN report->>'$.lastCollectRSSI' END END AS "lastCollectRSSI",
        CASE WHEN json_valid(report) THEN CASE WHEN json_type(report) = 'OBJECT' THEN report->>'$.spectralWindow' END END AS "spectralWindow",
        CASE WHEN json_valid(report) THEN CASE WHEN json_type(report) = 'OBJECT' THEN report->>'$.batteryLifeForecast' END END AS "batteryLifeForecast"
    FROM summaries
)
SELECT 'initialBatteryVoltage' AS field, count("initialBatteryVoltage") AS present,
       count("initialBatteryVoltage") FILTER (WHERE NOT regexp_full_match("initialBatteryVoltage", '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?')) AS malformed FROM f
UNION ALL
SELECT 'temperature' AS field, count("temperature") AS present,
       count("temperature") FILTER (WHERE NOT regexp_full_match("temperature", '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?')) AS malformed FROM f
UNION ALL
SELECT 'batteryConsumption' AS field, count("batteryConsumption") AS present,
       count("batteryConsumption") FILTER (WHERE NOT regexp_full_match("batteryConsumption", '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?')) AS malformed FROM f
UNION ALL
SELECT 'lastCollectRSSI' AS field, count("lastCollectRSSI") AS present,
       count("lastCollectRSSI") FILTER (WHERE NOT regexp_full_match("lastCollectRSSI", '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?')) AS malformed FROM f
UNION ALL
SELECT 'spectralWindow', count("spectralWindow"),
       count("spectralWindow") FILTER (WHERE NOT regexp_full_match("spectralWindow", '[ \t\n\r\f\x0b]*[+-]?\d+[ \t\n\r\f\x0b]*') OR TRY_CAST(trim("spectralWindow", E' \t\n\r\f\x0b') AS BIGINT) IS NULL) FROM f
UNION ALL
SELECT 'batteryLifeForecast', count("batteryLifeForecast"),
       count("batteryLifeForecast") FILTER (WHERE NOT regexp_full_match("batteryLifeForecast", '-?\d+') OR coalesce(TRY_CAST("batteryLifeForecast" AS BIGINT) NOT BETWEEN -9223286400000 AND 9223372036854, TRUE)) FROM f
