-- Battery-life forecast (epoch ms text, missing as 0) as a local minute.
WITH f AS (
    SELECT report_id,
        coalesce(CASE WHEN json_valid(report) THEN CASE WHEN json_type(report) = 'OBJECT' THEN report->>'$.batteryLifeForecast' END END, '0') AS t
    FROM summaries
)
SELECT report_id,
    CASE WHEN regexp_full_match(t, '-?\d+')
          AND TRY_CAST(t AS BIGINT) BETWEEN -9223286400000 AND 9223372036854
         THEN date_trunc('minute', epoch_ms(TRY_CAST(t AS BIGINT)) - INTERVAL 3 HOUR)
    END AS battery_forecast_at
FROM f
