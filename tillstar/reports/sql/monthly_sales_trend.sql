WITH records AS (FROM purchase_records)
{{fitted_months}}
ORDER BY month_label
