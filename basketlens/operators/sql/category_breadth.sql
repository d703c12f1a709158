SELECT h.household_id, CAST(COUNT(DISTINCT p.department) AS BIGINT) AS departments
FROM (SELECT DISTINCT household_key AS household_id FROM transaction_data) h
LEFT JOIN transaction_data t ON t.household_key = h.household_id
LEFT JOIN product p ON p.product_id = t.product_id
GROUP BY h.household_id
