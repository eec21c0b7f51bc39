WITH shop AS (
    SELECT count(*) AS n_rows, count(DISTINCT [city]) AS n_cities FROM ({{dated_transactions}})
), export AS (
    SELECT count(*) AS n_rows, count(DISTINCT [city]) AS n_cities, count(reject_reason) AS n_bad
    FROM ({{checked_export}})
)
SELECT attempts.*
FROM shop, export, LATERAL (VALUES
    (1, 'published', 0, shop.n_rows, shop.n_cities),
    (2, 'failed', 0, shop.n_rows, shop.n_cities),
    (3, 'skipped', 0, shop.n_rows, shop.n_cities),
    (4, if(n_bad > 0, 'failed', 'published'), n_bad,
     if(n_bad > 0, shop.n_rows, export.n_rows), if(n_bad > 0, shop.n_cities, export.n_cities))
) attempts(attempt, outcome, n_invalid, n_fact_rows, n_cities)
