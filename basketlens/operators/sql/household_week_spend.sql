SELECT w.household_id, CAST(w.week_no AS INT) AS week_no,
       CAST(COALESCE(s.sales, 0) AS DOUBLE) AS sales,
       AVG(CAST(COALESCE(s.sales, 0) AS DOUBLE)) OVER (
           PARTITION BY w.household_id ORDER BY w.week_no ROWS 3 PRECEDING) AS trailing_mean
FROM (SELECT household_key AS household_id, UNNEST(GENERATE_SERIES(
          MIN(week_no), (SELECT MAX(week_no) FROM transaction_data))) AS week_no
      FROM transaction_data GROUP BY household_key) w
LEFT JOIN (SELECT household_key AS household_id, week_no, SUM(sales_value) AS sales
           FROM transaction_data GROUP BY household_key, week_no) s
ON s.household_id = w.household_id AND s.week_no = w.week_no
