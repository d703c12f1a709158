SELECT CAST(l.o AS INTEGER) AS tier_order, l.label AS frequency_segment,
       (SELECT e[l.o] FROM edges) AS lower_edge, (SELECT e[l.o + 1] FROM edges) AS upper_edge,
       CAST(COUNT(f.household_id) AS BIGINT) AS households
FROM (VALUES (1, 'Rare'), (2, 'Occasional'), (3, 'Frequent'), (4, 'Very Frequent')) l(o, label)
LEFT JOIN features f ON f.frequency_segment = l.label GROUP BY l.o, l.label
