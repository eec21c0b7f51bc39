SELECT month_label, y AS total_amount,
       avg(y) OVER () + if(count(*) OVER () > 1, regr_slope(y, x) OVER (), 0) * (x - avg(x) OVER ())
           AS predicted_amount
FROM ({{month_totals}})
