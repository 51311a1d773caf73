-- Numeric summary fields read leniently; malformed, NaN and infinite text is NULL.
WITH f AS (
    SELECT report_id,
        CASE WHEN json_valid(report) THEN CASE WHEN json_type(report) = 'OBJECT' THEN report->>'$.initialBatteryVoltage' END END AS v,
        CASE WHEN json_valid(report) THEN CASE WHEN json_type(report) = 'OBJECT' THEN report->>'$.temperature' END END AS t,
        CASE WHEN json_valid(report) THEN CASE WHEN json_type(report) = 'OBJECT' THEN report->>'$.batteryConsumption' END END AS c,
        CASE WHEN json_valid(report) THEN CASE WHEN json_type(report) = 'OBJECT' THEN report->>'$.lastCollectRSSI' END END AS r
    FROM summaries
)
SELECT report_id,
    CASE WHEN regexp_full_match(v, '[\s\x0B]*[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?[\s\x0B]*') THEN TRY_CAST(v AS DOUBLE) END AS initial_voltage,
    CASE WHEN regexp_full_match(t, '[\s\x0B]*[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?[\s\x0B]*') THEN TRY_CAST(t AS DOUBLE) END AS temperature,
    CASE WHEN regexp_full_match(c, '[\s\x0B]*[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?[\s\x0B]*') THEN TRY_CAST(c AS DOUBLE) END AS consumption,
    CASE WHEN regexp_full_match(r, '[\s\x0B]*[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?[\s\x0B]*') THEN TRY_CAST(r AS DOUBLE) END AS rssi
FROM f
