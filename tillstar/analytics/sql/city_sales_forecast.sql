WITH lines AS (
    SELECT city, avg(x) AS mean_x, avg(y) AS mean_y,
           if(count(*) > 1, regr_slope(y, x), 0) AS monthly,
           max(max(x)) OVER () AS latest
    FROM ({{city_month_totals}})
    GROUP BY city
), ahead AS (
    SELECT city, horizon, latest + horizon AS x, mean_y + monthly * (x - mean_x) AS y
    FROM lines, range(1, 7) h(horizon)
)
SELECT city, horizon::INTEGER AS horizon, printf('%04d-%02d', x // 12, x % 12 + 1) AS month_label,
       if(abs(y) < 0.001, 0, y) AS forecast_amount
FROM ahead
