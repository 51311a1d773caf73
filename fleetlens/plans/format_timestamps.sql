-- Local creation time of each occurrence, to the second and day-first to the minute.
SELECT
    id AS occurrence_id,
    strftime(created_at - INTERVAL 3 HOUR, '%Y-%m-%d %H:%M:%S') AS created_local,
    strftime(date_trunc('minute', created_at - INTERVAL 3 HOUR), '%d/%m/%Y %H:%M') AS created_day_first
FROM occurrences
