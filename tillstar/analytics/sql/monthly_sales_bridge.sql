WITH spent AS (
    SELECT customer_id, {{month_number}} AS month, sum(amount) AS amount,
           min(month) OVER (PARTITION BY customer_id) AS first_month
    FROM ({{dated_amounts}})
    WHERE customer_id IS NOT NULL
    GROUP BY customer_id, month
), compared AS (
    FROM spent
    FULL JOIN (SELECT customer_id, month + 1 AS month, amount AS earlier FROM spent)
        USING (customer_id, month)
)
SELECT printf('%04d-%02d', month // 12, month % 12 + 1) AS month_label,
       coalesce(sum(earlier), 0)::DOUBLE AS previous_amount,
       coalesce(sum(amount) FILTER (month = first_month), 0)::DOUBLE AS from_new,
       coalesce(sum(amount) FILTER (month > first_month AND earlier IS NULL), 0)::DOUBLE
           AS from_returned,
       coalesce(sum(amount - earlier) FILTER (amount > earlier), 0)::DOUBLE AS from_spending_more,
       coalesce(sum(amount - earlier) FILTER (amount < earlier), 0)::DOUBLE AS from_spending_less,
       coalesce(sum(-earlier) FILTER (amount IS NULL), 0)::DOUBLE AS from_absent,
       coalesce(sum(amount), 0)::DOUBLE AS total_amount
FROM compared
WHERE month <= (SELECT max(month) FROM spent)
GROUP BY month
