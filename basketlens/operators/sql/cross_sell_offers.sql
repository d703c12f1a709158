, held AS (
    SELECT DISTINCT t.household_key, t.basket_id, p.commodity_desc AS kind
    FROM transaction_data t JOIN product p USING (product_id)
    WHERE p.commodity_desc IS NOT NULL
), single AS (SELECT kind, count(*) AS n FROM held GROUP BY kind),
affinity AS (
    SELECT a.kind AS kind, b.kind AS other, count(*) / sqrt(any_value(x.n)::DOUBLE * any_value(y.n)) AS value
    FROM held a JOIN held b ON a.household_key = b.household_key AND a.basket_id = b.basket_id
                           AND a.kind != b.kind
    JOIN single x ON x.kind = a.kind JOIN single y ON y.kind = b.kind
    GROUP BY ALL
), bought AS (SELECT DISTINCT household_key, kind FROM held),
scores AS (
    SELECT b.household_key, a.other AS commodity, round(sum(a.value), 9) AS score
    FROM bought b JOIN affinity a USING (kind)
    WHERE NOT EXISTS (FROM bought h WHERE h.household_key = b.household_key AND h.kind = a.other)
    GROUP BY ALL HAVING score > 0
)
SELECT household_key AS household_id,
       row_number() OVER (PARTITION BY household_key ORDER BY score DESC, commodity)::INT AS offer_rank,
       commodity, score
FROM scores QUALIFY offer_rank <= 10
