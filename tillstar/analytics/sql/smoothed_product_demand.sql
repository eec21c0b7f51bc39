WITH RECURSIVE months AS (
    SELECT product_id, {{month_number}} AS x, sum({{exact_amount}})::DOUBLE AS y
    FROM purchase_records
    WHERE isfinite(total_amount)
    GROUP BY ALL
), steps(product_id, x, n_months, level, trend) AS (
    SELECT product_id, min(x), 1::BIGINT, arg_min(y, x), 0::DOUBLE FROM months GROUP BY product_id
    UNION ALL
    SELECT s.product_id, s.x + 1, n_months + 1,
           0.3 * coalesce(y, 0) + 0.7 * (level + trend) AS new_level,
           0.1 * (new_level - level) + 0.9 * trend
    FROM steps s LEFT JOIN months m ON m.product_id = s.product_id AND m.x = s.x + 1
    WHERE s.x < (SELECT max(x) FROM months)
)
SELECT product_id, n_months, if(abs(level) < 0.001, 0, level) AS final_level,
       if(abs(trend) < 0.001, 0, trend) AS final_trend,
       if(abs(level + trend) < 0.001, 0, level + trend) AS next_forecast
FROM steps
WHERE x = (SELECT max(x) FROM months)
