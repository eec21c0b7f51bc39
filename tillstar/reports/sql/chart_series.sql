WITH records AS (FROM purchase_records)
{{chart_points}}
