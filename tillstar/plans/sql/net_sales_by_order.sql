WITH latest AS (
    FROM shop_transactions
    WHERE transaction_id IS NOT NULL
    QUALIFY row_ordinal = max(row_ordinal) OVER (PARTITION BY transaction_id)
), orders AS (
    SELECT o.transaction_id, transaction_date, customer_id, product_id, total_amount,
           count(refund_id) AS n_refunds, max(refund_date) AS last_refund_date,
           coalesce(sum(refund_amount::DECIMAL(38, 4)), 0) AS paid
    FROM latest o
    LEFT JOIN (SELECT DISTINCT * FROM sale_refunds WHERE isfinite(refund_amount)) r
        ON r.transaction_id = o.transaction_id
        AND refund_amount > 0 AND refund_date >= transaction_date
    WHERE transaction_date IS NOT NULL AND isfinite(total_amount) AND total_amount > 0
    GROUP BY ALL
)
SELECT transaction_id, transaction_date, customer_id, product_id, total_amount AS gross_amount,
       n_refunds, last_refund_date,
       least(paid, {{exact_amount}})::DOUBLE AS refunded_amount,
       greatest(paid - {{exact_amount}}, 0)::DOUBLE AS excess_amount,
       greatest({{exact_amount}} - paid, 0)::DOUBLE AS net_amount
FROM orders
