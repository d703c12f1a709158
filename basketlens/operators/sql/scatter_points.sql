SELECT household_id, basket_count, avg_basket_size, total_sales, overall_segment FROM features
WHERE basket_count IS NOT NULL AND avg_basket_size IS NOT NULL AND total_sales IS NOT NULL
