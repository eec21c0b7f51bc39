WITH incoming AS (
    FROM transaction_feed
    WHERE transaction_date IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY transaction_id, if(transaction_id IS NULL, seq_no, NULL) ORDER BY seq_no DESC
    ) = 1
), fates AS (
    SELECT transaction_date, {{exact_amount}} AS amount,
           if(transaction_id IN (SELECT transaction_id FROM incoming), 'removed', 'kept') AS fate
    FROM ({{dated_transactions}})
    UNION ALL
    SELECT transaction_date, {{exact_amount}}, 'added' FROM incoming
)
SELECT strftime(transaction_date, '%Y-%m') AS month_label,
       count(*) FILTER (fate <> 'added') AS n_before,
       count(*) FILTER (fate = 'removed') AS n_removed,
       count(*) FILTER (fate = 'added') AS n_added,
       count(*) FILTER (fate <> 'removed') AS n_after,
       coalesce(sum(amount) FILTER (fate <> 'added'), 0)::DOUBLE AS amount_before,
       coalesce(sum(amount) FILTER (fate <> 'removed'), 0)::DOUBLE AS amount_after
FROM fates
GROUP BY 1
HAVING n_removed + n_added > 0
