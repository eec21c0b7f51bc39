WITH records AS (FROM purchase_records)
SELECT count(*) AS n_months, if(n_months > 1, regr_slope(y, x) * 12, 0) AS slope,
       avg(y) - slope * avg(x) / 12 AS intercept
FROM ({{month_totals}})
HAVING count(*) > 0
