, b AS (SELECT household_key AS household_id, basket_id, SUM(sales_value) AS v, MIN(day) AS d
        FROM transaction_data GROUP BY household_key, basket_id),
flag AS (SELECT b.*, EXISTS (SELECT 1 FROM campaign_table ct JOIN campaign_desc cd
                             ON cd.campaign = ct.campaign
                             WHERE ct.household_key = b.household_id
                               AND b.d BETWEEN cd.start_day AND cd.end_day) AS inside
         FROM b),
agg AS (SELECT household_id,
               COUNT(*) FILTER (WHERE inside) AS ni, COUNT(*) FILTER (WHERE NOT inside) AS no,
               CAST(SUM(v) FILTER (WHERE inside) AS DOUBLE) AS si,
               CAST(SUM(v) FILTER (WHERE NOT inside) AS DOUBLE) AS so
        FROM flag GROUP BY household_id)
SELECT household_id, CAST(ni AS BIGINT) AS inside_baskets, CAST(no AS BIGINT) AS outside_baskets,
       CASE WHEN ni > 0 THEN si / ni END AS inside_mean,
       CASE WHEN no > 0 THEN so / no END AS outside_mean,
       CASE WHEN ni > 0 AND no > 0 AND so <> 0 THEN (si / ni) / (so / no) - 1 END AS uplift
FROM agg
