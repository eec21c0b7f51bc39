SELECT row_ordinal,
       if(COLUMNS(* EXCLUDE row_ordinal) IN {{missing_tokens}},
          NULL, COLUMNS(* EXCLUDE row_ordinal))
FROM import_rows
