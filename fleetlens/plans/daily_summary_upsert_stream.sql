-- Latest daily summary per activator id (a JSON string): greatest created_at,
-- then greatest report_id.
WITH d AS (
    SELECT report->>'$.id' AS activator_id, report_id, created_at, report
    FROM summaries
    WHERE CASE WHEN json_valid(report) THEN json_type(report) = 'OBJECT'
               AND report->>'$.type' = 'DAILY' AND json_type(report, '$.id') = 'VARCHAR' ELSE FALSE END
)
SELECT activator_id, report_id, created_at, report FROM d
QUALIFY row_number() OVER (PARTITION BY activator_id ORDER BY created_at DESC, report_id DESC) = 1
