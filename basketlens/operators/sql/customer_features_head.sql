SELECT * FROM features WHERE household_id IN (SELECT household_id FROM features ORDER BY household_id LIMIT 5)
