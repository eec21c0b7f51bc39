WITH cells AS ({{import_cells}})
{{conformed_cells}}
