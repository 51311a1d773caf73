-- Label of each position's first measure; NULL for invalid or missing JSON parts.
SELECT id AS position_id,
    CASE WHEN json_valid(details) THEN details->>'$.measures[0].label' END AS label
FROM positions
