WITH records AS (FROM purchase_records)
SELECT month_label, y AS total_amount FROM ({{month_totals}})
