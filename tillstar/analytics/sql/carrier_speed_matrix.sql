SELECT shipping_method, city,
       count(*) FILTER (category = 'Cepat') AS n_fast,
       count(*) FILTER (category = 'Sedang') AS n_medium,
       count(*) FILTER (category = 'Lambat') AS n_slow,
       count(*) FILTER (category = 'Tidak Diketahui') AS n_unknown,
       list(duration ORDER BY duration)[(count(duration) + 1) // 2] AS median_duration,
       list(duration ORDER BY duration)[(9 * count(duration) + 9) // 10] AS p90_duration
FROM (
    SELECT *, {{speed_category}} AS category, {{stated_duration}} AS duration
    FROM ({{dated_transactions}})
)
GROUP BY shipping_method, city
