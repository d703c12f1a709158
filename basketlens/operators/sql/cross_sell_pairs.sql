, held AS (
    SELECT DISTINCT t.household_key, t.basket_id, p.commodity_desc AS kind
    FROM transaction_data t JOIN product p USING (product_id)
    WHERE p.commodity_desc IS NOT NULL
), single AS (SELECT kind, count(*) AS n FROM held GROUP BY kind),
total AS (SELECT count(*) AS n FROM (SELECT DISTINCT household_key, basket_id FROM transaction_data)),
pairs AS (
    SELECT a.kind AS commodity_a, b.kind AS commodity_b, count(*) AS baskets
    FROM held a JOIN held b ON a.household_key = b.household_key AND a.basket_id = b.basket_id
                           AND a.kind < b.kind
    GROUP BY ALL
)
SELECT commodity_a, commodity_b, baskets, a.n AS baskets_a, b.n AS baskets_b,
       baskets::DOUBLE * total.n / (a.n::DOUBLE * b.n) AS lift
FROM pairs JOIN single a ON a.kind = commodity_a JOIN single b ON b.kind = commodity_b, total
