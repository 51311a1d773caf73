-- Gateway id and facility text without control, format, private-use or
-- separator characters other than the ASCII space.
SELECT
    regexp_replace(gateway_id, '[\p{Cc}\p{Cf}\p{Co}\p{Cs}]|[^\P{Z} ]', '', 'g') AS gateway_id,
    regexp_replace(facility_id, '[\p{Cc}\p{Cf}\p{Co}\p{Cs}]|[^\P{Z} ]', '', 'g') AS facility_id,
    health_check_ms
FROM gateways
