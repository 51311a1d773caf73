-- Rows of each relational source.
SELECT 'representatives' AS "table", count(*) AS rows FROM representatives
UNION ALL SELECT 'lookups', count(*) FROM lookups
UNION ALL SELECT 'companies', count(*) FROM companies
UNION ALL SELECT 'facilities', count(*) FROM facilities
UNION ALL SELECT 'users', count(*) FROM users
UNION ALL SELECT 'assets', count(*) FROM assets
UNION ALL SELECT 'boards', count(*) FROM boards
UNION ALL SELECT 'positions', count(*) FROM positions
UNION ALL SELECT 'summaries', count(*) FROM summaries
UNION ALL SELECT 'occurrences', count(*) FROM occurrences
UNION ALL SELECT 'diagnostics', count(*) FROM diagnostics
