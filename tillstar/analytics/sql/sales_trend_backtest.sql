WITH months AS ({{city_month_totals}}), tests AS (
    SELECT m.city,
           abs(m.y - avg(e.y) - regr_slope(e.y, e.x) * (m.x - avg(e.x))) AS trend_error,
           abs(m.y - arg_max(e.y, e.x)) AS naive_error
    FROM months m JOIN months e ON e.city IS NOT DISTINCT FROM m.city AND e.x < m.x
    GROUP BY m.city, m.x, m.y
    HAVING count(*) >= 6
)
SELECT city, count(*) AS n_tests,
       if(avg(trend_error) < 0.001, 0, avg(trend_error)) AS mae_trend,
       if(avg(naive_error) < 0.001, 0, avg(naive_error)) AS mae_naive
FROM tests
GROUP BY city
