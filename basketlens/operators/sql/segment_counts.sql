SELECT 'segment' AS kind, l.label, CAST(COUNT(f.household_id) AS BIGINT) AS households
FROM (VALUES ('Low'), ('Avg'), ('High'), ('VIP')) l(label)
LEFT JOIN features f ON f.segment = l.label GROUP BY l.label
UNION ALL
SELECT 'frequency_segment', l.label, CAST(COUNT(f.household_id) AS BIGINT)
FROM (VALUES ('Rare'), ('Occasional'), ('Frequent'), ('Very Frequent')) l(label)
LEFT JOIN features f ON f.frequency_segment = l.label GROUP BY l.label
