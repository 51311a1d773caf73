-- RSSI: values 0 <= v < 10 with at most one decimal are scaled by ten; missing is 0.
WITH f AS (
    SELECT report_id,
        CASE WHEN json_valid(report) THEN CASE WHEN json_type(report) = 'OBJECT' THEN report->>'$.lastCollectRSSI' END END AS r
    FROM summaries
), v AS (
    SELECT report_id,
        CASE WHEN regexp_full_match(r, '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?') THEN TRY_CAST(r AS DOUBLE) END AS x
    FROM f
)
SELECT report_id,
    CASE WHEN x IS NULL THEN 0.0
         WHEN x >= 0 AND x < 10 AND x * 10 = round(x * 10) THEN x * 10
         ELSE x END AS rssi
FROM v
