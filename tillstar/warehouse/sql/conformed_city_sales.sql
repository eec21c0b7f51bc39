SELECT canonical_city, count(DISTINCT city) AS n_spellings, count(*) AS n_transactions,
       sum({{exact_amount}})::DOUBLE AS total_amount,
       coalesce(sum({{exact_amount}}) FILTER (city <> canonical_city), 0)::DOUBLE
           AS misspelt_amount
FROM shop_transactions
LEFT JOIN (SELECT city, canonical_city FROM ({{city_spelling_clusters}})) USING (city)
GROUP BY canonical_city
