WITH months AS (
    SELECT product_id, city, {{month_number}} AS x, sum({{exact_amount}})::DOUBLE AS y
    FROM purchase_records
    WHERE isfinite(total_amount)
    GROUP BY ALL
), lines AS (
    SELECT product_id, city, count(*) AS n_months, if(n_months > 1, regr_slope(y, x), 0) AS monthly,
           avg(y) + monthly * (max(x) - avg(x)) AS fitted
    FROM months
    GROUP BY product_id, city
)
SELECT product_id, city, n_months, if(abs(monthly * 12) < 0.001, 0, monthly * 12) AS slope,
       if(abs(fitted) < 0.001, 0, fitted) AS last_fitted
FROM lines
