-- Spectral window integer text halved, truncated toward zero.
WITH f AS (
    SELECT report_id,
        CASE WHEN json_valid(report) THEN CASE WHEN json_type(report) = 'OBJECT' THEN report->>'$.spectralWindow' END END AS t
    FROM summaries
), v AS (
    SELECT report_id,
        CASE WHEN regexp_full_match(t, '[ \t\n\r\f\x0b]*[+-]?\d+[ \t\n\r\f\x0b]*')
             THEN TRY_CAST(trim(t, E' \t\n\r\f\x0b') AS BIGINT) END AS n
    FROM f
)
SELECT report_id, CASE WHEN n < 0 THEN -((-n) // 2) ELSE n // 2 END AS spectral_window FROM v
