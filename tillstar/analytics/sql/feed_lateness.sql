SELECT (entered_at::DATE - transaction_date)::INTEGER AS days_late, count(*) AS n_transactions,
       count(*) FILTER (transaction_date < date_trunc('month', entered_at)) AS n_into_past_month,
       sum({{exact_amount}})::DOUBLE AS total_amount,
       sum(count(*)) OVER (ORDER BY days_late) / sum(count(*)) OVER () AS share_entered
FROM (SELECT DISTINCT * FROM transaction_feed WHERE transaction_date IS NOT NULL)
GROUP BY days_late
