WITH imported AS ({{records_reload}}), records AS (FROM imported)
{{chart_points}}
