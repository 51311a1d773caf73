-- Gateway items whose facility text is unreadable or names no facility.
WITH items AS (
    SELECT
        regexp_replace(gateway_id, '[\p{Cc}\p{Cf}\p{Co}\p{Cs}]|[^\P{Z} ]', '', 'g') AS gateway_id,
        facility_id AS facility_text,
        CASE
            WHEN regexp_full_match(facility_id, '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?')
             AND TRY_CAST(facility_id AS DOUBLE) = floor(TRY_CAST(facility_id AS DOUBLE))
            THEN CAST(TRY_CAST(facility_id AS DOUBLE) AS BIGINT)
        END AS fid
    FROM gateways
)
SELECT gateway_id, facility_text,
    CASE WHEN fid IS NULL THEN 'unreadable' ELSE 'unknown facility' END AS reason
FROM items
WHERE fid IS NULL OR fid NOT IN (SELECT id FROM facilities)
