-- Firmware text of each summary; text with no letter (or none) is 'Indefinido'.
WITH f AS (
    SELECT report_id,
        CASE WHEN json_valid(report) THEN CASE WHEN json_type(report) = 'OBJECT' THEN report->>'$.firmware' END END AS firmware_raw
    FROM summaries
)
SELECT report_id, firmware_raw,
    CASE WHEN regexp_matches(firmware_raw, '\pL') THEN firmware_raw ELSE 'Indefinido' END AS firmware
FROM f
