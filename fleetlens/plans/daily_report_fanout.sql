-- Activators (string ids) with two or more daily reports.
WITH d AS (
    SELECT report->>'$.id' AS activator_id, report, created_at
    FROM summaries
    WHERE CASE WHEN json_valid(report) THEN json_type(report) = 'OBJECT'
               AND report->>'$.type' = 'DAILY' AND json_type(report, '$.id') = 'VARCHAR' ELSE FALSE END
)
SELECT activator_id, count(*) AS daily_reports, count(DISTINCT report) AS distinct_bodies,
       min(created_at) AS first_created_at, max(created_at) AS last_created_at
FROM d GROUP BY activator_id HAVING count(*) >= 2
