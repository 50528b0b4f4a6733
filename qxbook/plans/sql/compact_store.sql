SELECT 'mortality_life_table' AS table_name, count(*) AS row_count FROM mortality_life_table
UNION ALL
SELECT 'policies', count(*) FROM policies
UNION ALL
SELECT 'claims', count(*) FROM claims
