SELECT t.household_key AS household_id, t.basket_id, t.day, t.product_id, t.quantity,
       t.sales_value, t.store_id, t.retail_disc, t.trans_time, t.week_no, t.coupon_disc,
       t.coupon_match_disc, t.trans_ts, f.segment, p.manufacturer, p.department, p.brand,
       p.commodity_desc, p.sub_commodity_desc, p.curr_size_of_product
FROM transaction_data t
LEFT JOIN features f ON f.household_id = t.household_key
LEFT JOIN product p ON p.product_id = t.product_id
