-- Display rounding, halves to even: voltage 2 decimals, temperature 0, consumption 3.
WITH f AS (
    SELECT report_id,
        CASE WHEN json_valid(report) THEN CASE WHEN json_type(report) = 'OBJECT' THEN report->>'$.initialBatteryVoltage' END END AS v,
        CASE WHEN json_valid(report) THEN CASE WHEN json_type(report) = 'OBJECT' THEN report->>'$.temperature' END END AS t,
        CASE WHEN json_valid(report) THEN CASE WHEN json_type(report) = 'OBJECT' THEN report->>'$.batteryConsumption' END END AS c
    FROM summaries
), n AS (
    SELECT report_id,
        CASE WHEN regexp_full_match(v, '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?') THEN TRY_CAST(v AS DOUBLE) END AS v,
        CASE WHEN regexp_full_match(t, '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?') THEN TRY_CAST(t AS DOUBLE) END AS t,
        CASE WHEN regexp_full_match(c, '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?') THEN TRY_CAST(c AS DOUBLE) END AS c
    FROM f
)
SELECT report_id,
    CASE WHEN round_even(v * 100, 0) = 0 THEN 0.0 ELSE round_even(v * 100, 0) / 100 END AS initial_voltage,
    CASE WHEN round_even(t, 0) = 0 THEN 0.0 ELSE round_even(t, 0) END AS temperature,
    CASE WHEN round_even(c * 1000, 0) = 0 THEN 0.0 ELSE round_even(c * 1000, 0) / 1000 END AS consumption
FROM n
