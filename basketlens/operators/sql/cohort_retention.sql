, bought AS (
    SELECT household_key, date_trunc('month', trans_ts)::DATE AS month, sales_value,
           date_trunc('month', min(trans_ts) OVER (PARTITION BY household_key))::DATE AS cohort
    FROM transaction_data
), sizes AS (SELECT cohort, count(DISTINCT household_key) AS households FROM bought GROUP BY cohort),
grid AS (
    SELECT cohort, households, unnest(generate_series(
        cohort, (SELECT max(month) FROM bought), INTERVAL 1 MONTH))::DATE AS month
    FROM sizes
)
SELECT g.cohort, datediff('month', g.cohort, g.month)::INTEGER AS months_since, g.households,
       count(DISTINCT b.household_key) AS active_households,
       count(DISTINCT b.household_key)::DOUBLE / g.households AS retention,
       coalesce(sum(b.sales_value), 0)::DOUBLE AS sales
FROM grid g LEFT JOIN bought b ON b.cohort = g.cohort AND b.month = g.month
GROUP BY g.cohort, g.month, g.households
